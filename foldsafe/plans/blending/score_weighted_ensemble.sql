WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, fold, score) - 1) / 2 AS midrank
    FROM scores
), by_fold AS (
    SELECT model_name, avg(((score >= 0.5)::INT = survived)::INT) AS accuracy,
           (sum(midrank * survived) - sum(survived) * (sum(survived) + 1) / 2)
               / nullif(sum(survived) * sum(1 - survived), 0) AS roc_auc
    FROM ranked
    GROUP BY model_name, fold
), weights AS (
    SELECT model_name, coalesce(avg(roc_auc), avg(accuracy)) AS weight FROM by_fold GROUP BY ALL
), bag_scores AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM test_scores)
          ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    SEMI JOIN test_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), means AS (
    SELECT passenger_id, model_name, avg(score) AS score
    FROM bag_scores
    WHERE model_name <> 'neural'
    GROUP BY ALL
)
SELECT passenger_id, count(score)::INT AS n_models,
       round(sum(weight * score) / nullif(sum(weight), 0), 9) AS probability,
       (probability >= 0.5)::INT AS survived
FROM test_passengers LEFT JOIN means USING (passenger_id) LEFT JOIN weights USING (model_name)
GROUP BY passenger_id
