WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), complete AS (
    SELECT * FROM scores QUALIFY count(*) OVER (PARTITION BY passenger_id) = 5
), measured AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
           covar_samp(a.score - a.survived, b.score - b.survived) AS covariance
    FROM complete a JOIN complete b USING (passenger_id)
    GROUP BY ALL
), cells AS (
    SELECT model_a, unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_b
    FROM (SELECT unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_a)
)
SELECT model_a, model_b, coalesce(n, 0) AS n_rows, covariance
FROM cells LEFT JOIN measured USING (model_a, model_b)
