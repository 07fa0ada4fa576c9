WITH means AS (
    SELECT passenger_id, avg(boost_a) FILTER (isfinite(boost_a) AND boost_a BETWEEN 0 AND 1) AS a,
           avg(forest) FILTER (isfinite(forest) AND forest BETWEEN 0 AND 1) AS f,
           avg(boost_b) FILTER (isfinite(boost_b) AND boost_b BETWEEN 0 AND 1) AS b,
           count(DISTINCT bag)::INT AS n_bags, max(scored_at) AS last_scored_at
    FROM (SELECT DISTINCT * FROM test_scores)
    GROUP BY passenger_id
)
SELECT passenger_id,
       round(0.50 * coalesce(a, 0) + 0.40 * coalesce(f, 0) + 0.10 * coalesce(b, 0), 9) AS probability,
       (probability >= 0.5)::INT AS survived, n_bags, a + f + b IS NOT NULL AS all_models_present,
       last_scored_at
FROM means
