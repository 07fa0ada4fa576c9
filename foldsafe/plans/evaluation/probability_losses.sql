WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT model_name, count(score) AS n_rows,
       avg(-ln(greatest(if(survived = 1, score, 1 - score), 1e-15))) FILTER (score IS NOT NULL)
           AS log_loss,
       avg(pow(score - survived, 2)) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(survived), 0) AS r2
FROM (SELECT unnest(['boost_a', 'boost_b', 'boost_c', 'forest', 'neural']) AS model_name)
LEFT JOIN scores USING (model_name)
GROUP BY model_name
