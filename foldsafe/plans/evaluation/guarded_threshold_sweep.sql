WITH scores AS (
    SELECT *
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), tried AS (
    SELECT model_name, survived, score,
           unnest([if(i = 299, 0.6, 0.3::DOUBLE + i * (0.3::DOUBLE / 299)) FOR i IN range(300)])
               AS threshold
    FROM scores
)
SELECT model_name, count(*) AS n_rows, threshold,
       count(*) FILTER (score >= threshold) AS n_predicted_ones,
       count(*) FILTER ((score >= threshold)::INT = survived) / n_rows AS accuracy,
       n_predicted_ones BETWEEN 32 * n_rows // 100 AND 43 * n_rows // 100 AS guarded
FROM tried
GROUP BY model_name, threshold
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY guarded DESC, accuracy DESC, threshold) = 1
