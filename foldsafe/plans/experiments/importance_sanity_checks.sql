WITH entries AS (
    SELECT file_id, unnest(importances, recursive := true), unnest(range(len(importances))) AS place
    FROM model_files
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY importance DESC, place) AS rank_no
    FROM entries
    WHERE feature IS NOT NULL AND isfinite(importance)
)
SELECT file_id, experiment_id, model_name, count(feature)::INT AS n_features,
       arg_min(feature, rank_no) AS top_feature,
       bool_or(regexp_matches(feature, '(?i)sex|title|pclass')) FILTER (rank_no <= 5)
           AS expected_rank_high,
       bool_and(feature NOT ILIKE '%passengerid%') FILTER (rank_no <= 5) AS id_not_high,
       CASE WHEN n_features = 0 THEN 'skipped' WHEN expected_rank_high AND id_not_high THEN 'passed'
            ELSE 'failed' END AS verdict
FROM model_files LEFT JOIN ranked USING (file_id)
GROUP BY file_id, experiment_id, model_name
