WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), based AS (
    SELECT *, coalesce(embarked, 'S') AS port,
           coalesce(fare, median(fare) FILTER (pclass = 3 AND coalesce(embarked, 'S') = 'S') OVER ())
               AS fare_filled,
           regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) AS title,
           count(*) OVER (PARTITION BY ticket) AS ticket_frequency,
           (sex = 'female')::INT AS f
    FROM pooled
)
SELECT dataset, passenger_id, port, fare_filled, if(fare_filled = 0, 1, 0) AS is_zero_fare,
       (title = 'Rev')::INT AS is_rev,
       CASE WHEN title = 'Mr' THEN 0 WHEN title IN ('Miss', 'Mlle', 'Ms') THEN 1
            WHEN title IN ('Mrs', 'Mme') THEN 2 WHEN title = 'Master' THEN 3 ELSE 4 END AS title_code,
       ticket_frequency, fare_filled / ticket_frequency AS unit_fare,
       ln(1 + if(unit_fare < 0, 0, unit_fare)) AS log_unit_fare,
       sibsp + parch + 1 AS family_size,
       (family_size = 1 AND ticket_frequency > 1)::INT AS is_companion,
       (3 * f + pclass)::INT AS sex_class, (5 * f + log_unit_fare) / pclass AS priority_score,
       if(pclass = 3 AND f = 1 AND (port = 'C' OR unit_fare >= 7.8), 1, 0) AS third_class_female_edge,
       (pclass = 3 AND family_size >= 5)::INT AS third_class_large_family
FROM based
