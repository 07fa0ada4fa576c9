WITH parsed AS (
    SELECT age, fare, sex, embarked, survived::VARCHAR AS survived, pclass::VARCHAR AS pclass,
           if(regexp_matches(full_name, ',[^.]*\.'),
              regexp_extract(full_name, ',\s*([^.]*?)\s*\.', 1), 'Unknown') AS title
    FROM train_passengers
), points (plot, group_a, group_b, v) AS (
    SELECT 'age', '(all)', '(all)', age FROM parsed
    UNION ALL SELECT 'fare', '(all)', '(all)', fare FROM parsed
    UNION ALL SELECT 'age_by_survived', survived, '(all)', age FROM parsed
    UNION ALL SELECT 'age_by_sex_survived', sex, survived, age FROM parsed
    UNION ALL SELECT 'age_by_title_survived', title, survived, age FROM parsed
    UNION ALL SELECT 'fare_by_pclass', pclass, '(all)', fare FROM parsed
    UNION ALL SELECT 'fare_by_pclass_embarked', pclass, embarked, fare FROM parsed
), fenced AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q25, quantile_cont(v, 0.5) OVER box AS q50,
           quantile_cont(v, 0.75) OVER box AS q75,
           v BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM points
    WHERE v IS NOT NULL AND group_b IS NOT NULL
    WINDOW box AS (PARTITION BY plot, group_a, group_b)
)
SELECT plot, group_a, group_b, count(*) AS n_rows, q25, q50, q75,
       min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
