WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), counted AS (
    SELECT *, greatest(count(survived) OVER (PARTITION BY ticket), 1) AS n FROM pooled
), features AS (
    SELECT dataset, passenger_id, unnest(range(1, 7)) AS feature,
           unnest([age, sibsp, parch, sibsp + parch + 1, n, fare / n]) AS v
    FROM counted
), filled AS (
    SELECT *, coalesce(v, median(v) FILTER (dataset = 'train') OVER (PARTITION BY feature)) AS x
    FROM features
), scales AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM filled
    WHERE dataset = 'train'
    GROUP BY feature
), scaled AS (
    SELECT dataset, passenger_id, list((x - mean) / deviation ORDER BY feature) AS z
    FROM filled LEFT JOIN scales USING (feature)
    GROUP BY ALL
)
SELECT dataset, passenger_id, z[1] AS z_age, z[2] AS z_sibsp, z[3] AS z_parch,
       z[4] AS z_family_size, z[5] AS z_ticket_frequency, z[6] AS z_unit_fare
FROM scaled
