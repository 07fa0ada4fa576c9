WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT DISTINCT model_name, score AS threshold,
       (sum(survived) OVER from_above)::BIGINT AS true_pos,
       (sum(1 - survived) OVER from_above)::BIGINT AS false_pos,
       true_pos / nullif(sum(survived) OVER (PARTITION BY model_name), 0) AS tpr,
       false_pos / nullif(sum(1 - survived) OVER (PARTITION BY model_name), 0) AS fpr
FROM scores
WINDOW from_above AS (PARTITION BY model_name ORDER BY score DESC)
