WITH bag_scores AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM test_scores)
          ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    SEMI JOIN test_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), means AS (
    SELECT model_name, round(avg(score), 9) AS score FROM bag_scores GROUP BY passenger_id, model_name
), cuts AS (
    SELECT model_name, count(*) AS n_rows, (157 * n_rows + 417) // 418 AS quota,
           list(score ORDER BY score DESC)[quota] AS threshold
    FROM means
    GROUP BY model_name
)
SELECT cuts.*, count(*) FILTER (score >= threshold) AS n_selected,
       count(*) FILTER (score = threshold) AS n_tied,
       count(*) FILTER ((score >= threshold) <> (score >= 0.5)) AS n_flipped
FROM cuts JOIN means USING (model_name)
GROUP BY ALL
