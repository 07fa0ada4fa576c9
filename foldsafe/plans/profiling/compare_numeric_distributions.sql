WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), measured AS (
    SELECT dataset, unnest(['age', 'fare']) AS column_name, unnest([age, fare]) AS v FROM pooled
    UNION ALL
    VALUES ('train', 'age', NULL), ('train', 'fare', NULL), ('test', 'age', NULL), ('test', 'fare', NULL)
)
SELECT dataset, column_name, count(v) AS n_known, count(*) - count(v) - 1 AS n_null,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM measured
GROUP BY ALL
