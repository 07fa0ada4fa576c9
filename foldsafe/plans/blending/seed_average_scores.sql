WITH bag_scores AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM test_scores)
          ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    SEMI JOIN test_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), expected AS (
    SELECT passenger_id, unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name
    FROM test_passengers
)
SELECT passenger_id, model_name, count(score)::INT AS n_bags, avg(score) AS probability,
       min(score) AS lowest, max(score) AS highest
FROM expected LEFT JOIN bag_scores USING (passenger_id, model_name)
GROUP BY ALL
