WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM scores
    WHERE model_name = 'boost_a'
), means AS (
    SELECT passenger_id,
           avg(if(isfinite(COLUMNS('boost_|forest|neural'))
                  AND COLUMNS('boost_|forest|neural') BETWEEN 0 AND 1,
                  COLUMNS('boost_|forest|neural'), NULL))
    FROM (SELECT DISTINCT * FROM test_scores)
    GROUP BY passenger_id
), cells (item, survived, prediction) AS (
    VALUES ('true_negative', 0, 0), ('false_positive', 0, 1),
           ('false_negative', 1, 0), ('true_positive', 1, 1)
)
SELECT 'confusion' AS figure, item, count(score) AS n_rows,
       100 * n_rows / (SELECT nullif(count(*), 0) FROM ranked) AS amount
FROM cells c LEFT JOIN ranked r ON r.survived = c.survived AND (score >= 0.5)::INT = prediction
GROUP BY item
UNION ALL
SELECT 'roc', 'auc', count(*),
       (sum(midrank * survived) - sum(survived) * (sum(survived) + 1) / 2)
               / nullif(sum(survived) * sum(1 - survived), 0)
FROM ranked
UNION ALL
SELECT 'survival', 'train', count(*), avg(survived) FROM train_passengers
UNION ALL
SELECT 'survival', 'predicted_test', count(boost_a), avg((round(boost_a, 9) >= 0.5)::INT)
FROM test_passengers JOIN means USING (passenger_id)
