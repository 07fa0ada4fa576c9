WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), score_rows AS (
    SELECT 'train' AS dataset, * FROM oof_scores
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS dataset, * FROM test_scores
), scores AS (
    SELECT dataset, passenger_id,
           unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name,
           unnest([boost_a, boost_b, boost_c, forest, neural]) AS score,
           (dataset, passenger_id) IN (SELECT dataset, passenger_id FROM pooled) AS known
    FROM score_rows
), checks AS (
    SELECT *, unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name
    FROM (SELECT 'train' AS dataset, count(*) AS n_expected FROM train_passengers
          UNION ALL
          SELECT 'test', count(*) FROM test_passengers)
)
SELECT dataset, model_name, n_expected,
       n_expected - count(DISTINCT passenger_id) FILTER (known AND isfinite(score) AND score BETWEEN 0 AND 1) AS n_unscored,
       count(DISTINCT passenger_id) FILTER (NOT known) AS n_unknown_ids,
       count(passenger_id) - count(score) AS n_null,
       count(*) FILTER (NOT isfinite(score)) AS n_non_finite,
       count(*) FILTER (isfinite(score) AND score NOT BETWEEN 0 AND 1) AS n_out_of_range,
       n_unscored + n_unknown_ids + n_null + n_non_finite + n_out_of_range = 0 AS passed
FROM checks LEFT JOIN scores USING (dataset, model_name)
GROUP BY dataset, model_name, n_expected
