WITH scores AS (
    SELECT model_name, fold, survived, score
    FROM (UNPIVOT oof_scores ON boost_a, boost_b, boost_c, forest, neural INTO NAME model_name VALUE score)
    JOIN train_passengers USING (passenger_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
), quotas AS (
    SELECT model_name, fold, list(score ORDER BY score DESC)[(157 * count(*) + 417) // 418] AS threshold
    FROM scores
    GROUP BY model_name, fold
), tried AS (
    SELECT q.model_name, q.fold, survived, score,
           unnest([if(i = 299, 0.6, 0.3::DOUBLE + i * (0.3::DOUBLE / 299)) FOR i IN range(300)])
               AS threshold
    FROM quotas q JOIN scores s ON s.model_name = q.model_name AND s.fold <> q.fold
), guarded AS (
    SELECT model_name, fold, threshold
    FROM tried
    GROUP BY model_name, fold, threshold
    QUALIFY row_number() OVER (
        PARTITION BY model_name, fold
        ORDER BY count(*) FILTER (score >= threshold)
                     BETWEEN 32 * count(*) // 100 AND 43 * count(*) // 100 DESC,
                 count(*) FILTER ((score >= threshold)::INT = survived) DESC, threshold) = 1
), rules AS (
    SELECT *, 'quota' AS rule_name FROM quotas
    UNION ALL SELECT *, 'guarded' FROM guarded
    UNION ALL SELECT model_name, fold, 0.5, 'fixed' FROM quotas
)
SELECT model_name, fold, rule_name, threshold, count(*) AS n_rows,
       count(*) FILTER (score >= threshold) AS n_predicted_ones,
       count(*) FILTER ((score >= threshold)::INT = survived) / n_rows AS accuracy
FROM scores JOIN rules USING (model_name, fold)
GROUP BY model_name, fold, rule_name, threshold
