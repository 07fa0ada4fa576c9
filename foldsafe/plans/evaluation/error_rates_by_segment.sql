WITH judged AS (
    SELECT (boost_a >= 0.5)::INT <> survived AS wrong, pclass::VARCHAR AS pclass, sex,
           coalesce(embarked, '(missing)') AS embarked,
           CASE WHEN age IS NULL OR age <= -0.5 THEN 'Missing' WHEN age <= 12 THEN 'Child'
                WHEN age <= 18 THEN 'Teen' WHEN age <= 49.999999 THEN 'Adult' ELSE 'Senior' END
               AS age_band
    FROM train_passengers JOIN oof_scores USING (passenger_id)
    WHERE isfinite(boost_a) AND boost_a BETWEEN 0 AND 1
)
SELECT segment, category, count(*) AS n_rows, count(*) FILTER (wrong) AS n_errors,
       n_errors / n_rows AS error_rate,
       row_number() OVER (PARTITION BY segment ORDER BY error_rate DESC, category) <= 3 AS among_worst
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (wrong)) INTO NAME segment VALUE category)
GROUP BY segment, category
