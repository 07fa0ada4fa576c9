WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), categories AS (
    SELECT dataset, passenger_id, unnest(range(5)) AS feature,
           unnest([sex, coalesce(embarked, 'Unknown'),
                   regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g'),
                   sex || '_' || pclass, if(cabin IS NULL, '0', '1')]) AS category
    FROM pooled
), places AS (
    SELECT *, row_number() OVER (ORDER BY feature, category) - 1 AS place
    FROM (SELECT DISTINCT feature, category FROM categories WHERE dataset = 'train')
)
SELECT dataset, passenger_id,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS active,
       (SELECT count(*) FROM places) AS width
FROM categories LEFT JOIN places USING (feature, category)
GROUP BY dataset, passenger_id
