WITH scores AS (
    SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_day,
           unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name,
           unnest([boost_a, boost_b, boost_c, forest, neural]) AS score
    FROM (SELECT DISTINCT * FROM test_scores)
)
SELECT score_day, model_name, count(*) FILTER (isfinite(score) AND score BETWEEN 0 AND 1) AS n_valid,
       count(*) - n_valid AS n_invalid, count(*) FILTER (isfinite(score) AND score BETWEEN 0.5 AND 1) AS n_positive,
       n_positive / nullif(n_valid, 0) AS survival_rate,
       coalesce(survival_rate NOT BETWEEN 0.328 AND 0.428, true) AS drifted
FROM scores
GROUP BY score_day, model_name
