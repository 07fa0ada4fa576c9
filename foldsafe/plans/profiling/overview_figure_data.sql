WITH names AS (
    SELECT ['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'] AS names
), cells AS (
    SELECT row_label, unnest(names) AS column_label FROM (SELECT names, unnest(names) AS row_label FROM names)
), complete AS (
    UNPIVOT (SELECT passenger_id, survived::DOUBLE AS survived, pclass, age, sibsp, parch, fare
             FROM train_passengers WHERE age IS NOT NULL AND fare IS NOT NULL)
    ON COLUMNS(* EXCLUDE (passenger_id)) INTO NAME label VALUE v
), measured AS (
    SELECT a.label AS row_label, b.label AS column_label, count(*) AS n, corr(a.v, b.v) AS r
    FROM complete a JOIN complete b USING (passenger_id)
    GROUP BY ALL
)
SELECT 'survival' AS figure, pclass::VARCHAR AS row_label, sex AS column_label,
       count(*) AS n_rows, avg(survived) AS amount
FROM train_passengers
GROUP BY ALL
UNION ALL
SELECT 'correlation', row_label, column_label, coalesce(n, 0), if(isfinite(r), r, NULL)
FROM cells LEFT JOIN measured USING (row_label, column_label)
