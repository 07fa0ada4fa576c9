WITH numbers AS (
    SELECT passenger_id,
           unnest(['age', 'fare', 'sibsp', 'parch', 'family_size', 'survived']) AS subject,
           unnest([age, fare, sibsp, parch, sibsp + parch + 1, survived]) AS v
    FROM (SELECT * FROM train_passengers UNION ALL BY NAME SELECT NULL AS passenger_id)
), stats AS (
    SELECT subject, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS lo,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
           quantile_cont(v, 0.75) AS q75, max(v) AS hi,
           q25 - 1.5 * (q75 - q25) AS lower_bound, q75 + 1.5 * (q75 - q25) AS upper_bound
    FROM numbers
    WHERE subject <> 'survived'
    GROUP BY subject
), outliers AS (
    SELECT subject, n, lower_bound, upper_bound,
           count(*) FILTER (v < lower_bound OR v > upper_bound) AS n_outside
    FROM numbers JOIN stats USING (subject)
    WHERE subject IN ('age', 'fare')
    GROUP BY ALL
), gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_passengers)
    ON COLUMNS(*) INTO NAME subject VALUE n_null
), shapes (subject, amounts) AS (
    SELECT 'train', [count(*), 12, count(*) - count(DISTINCT t)] FROM train_passengers t
    UNION ALL
    SELECT 'test', [count(*), 11, count(*) - count(DISTINCT t)] FROM test_passengers t
)
SELECT 'shape' AS section, subject, unnest(['rows', 'columns', 'duplicate_rows']) AS stat,
       unnest(amounts)::DOUBLE AS amount
FROM shapes
UNION ALL
SELECT 'missing', subject, unnest(['count', 'percent']),
       unnest([n_null, 100 * n_null / (SELECT count(*) FROM train_passengers)])
FROM gaps
WHERE n_null > 0
UNION ALL
SELECT 'target', survived::VARCHAR, 'share', count(*) / sum(count(*)) OVER ()
FROM train_passengers
GROUP BY survived
UNION ALL
SELECT 'numeric', subject, unnest(['count', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']),
       unnest([n, mean, std, lo, q25, q50, q75, hi])
FROM stats
UNION ALL
SELECT 'outliers', subject, unnest(['lower_bound', 'upper_bound', 'count', 'percent']),
       unnest([lower_bound, upper_bound, n_outside, 100 * n_outside / nullif(n, 0)])
FROM outliers
UNION ALL
SELECT 'correlation', a.subject, b.subject, if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL)
FROM numbers a JOIN numbers b ON a.passenger_id IS NOT DISTINCT FROM b.passenger_id
GROUP BY a.subject, b.subject
