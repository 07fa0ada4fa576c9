WITH parsed AS (
    SELECT survived, sex, pclass::VARCHAR AS pclass, coalesce(embarked, '(missing)') AS embarked,
           (sibsp + parch + 1)::VARCHAR AS family_size,
           if(regexp_matches(full_name, ',[^.]*\.'),
              regexp_extract(full_name, ',\s*([^.]*?)\s*\.', 1), 'Unknown') AS title,
           coalesce(nullif(regexp_extract(cabin, '\S'), ''), 'Unknown') AS deck
    FROM train_passengers
)
SELECT segment, category, count(*) AS n_rows, sum(survived)::BIGINT AS n_survived,
       avg(survived) AS survival_rate
FROM (UNPIVOT parsed ON COLUMNS(* EXCLUDE (survived)) INTO NAME segment VALUE category)
GROUP BY ALL
