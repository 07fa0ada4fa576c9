WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), complete AS (
    SELECT * FROM scores QUALIFY count(*) OVER (PARTITION BY passenger_id) = 5
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, fold, score) - 1) / 2 AS midrank
    FROM complete
), by_fold AS (
    SELECT model_name, fold, count(*) AS n_rows,
           count(*) FILTER (score >= 0.5 AND survived = 1) AS true_pos,
           count(*) FILTER (score >= 0.5 AND survived = 0) AS false_pos,
           count(*) FILTER (score < 0.5 AND survived = 0) AS true_neg,
           count(*) FILTER (score < 0.5 AND survived = 1) AS false_neg,
           (true_pos + true_neg) / n_rows AS accuracy,
           true_pos / greatest(2 * true_pos + false_pos + false_neg, 1)
               + true_neg / greatest(2 * true_neg + false_pos + false_neg, 1) AS f1_macro,
           (sum(midrank * survived) - sum(survived) * (sum(survived) + 1) / 2)
               / nullif(sum(survived) * sum(1 - survived), 0) AS roc_auc
    FROM ranked
    GROUP BY model_name, fold
)
SELECT * FROM by_fold
