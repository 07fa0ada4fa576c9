WITH newest AS (
    SELECT *
    FROM model_files
    WHERE bag IS NULL OR bag IN (42, 101, 202, 303, 404, 505, 606, 707, 808, 909)
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, model_name, bag ORDER BY saved_at DESC, file_id DESC) = 1
), chosen AS (
    SELECT * FROM newest
    QUALIFY bag IS NOT NULL OR count(bag) OVER (PARTITION BY experiment_id, model_name) = 0
), expected AS (
    SELECT DISTINCT experiment_id,
           unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name
    FROM model_files
)
SELECT experiment_id, model_name,
       CASE WHEN count(bag) > 0 THEN 'bags' WHEN count(file_id) > 0 THEN 'default' ELSE 'missing' END
           AS resolved_by,
       coalesce(list(file_id ORDER BY bag) FILTER (file_id IS NOT NULL), []) AS file_ids,
       max(saved_at) AS newest_saved_at
FROM expected LEFT JOIN chosen USING (experiment_id, model_name)
GROUP BY experiment_id, model_name
