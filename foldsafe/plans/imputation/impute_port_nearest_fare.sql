WITH known AS (
    SELECT passenger_id, pclass, fare, embarked FROM train_passengers WHERE embarked IS NOT NULL
), train_offers AS (
    SELECT 'train' AS dataset, passenger_id, pclass, fare,
           (SELECT min({gap: abs(d.fare - p.fare), id: d.passenger_id, port: d.embarked})
            FROM known d WHERE d.pclass = p.pclass AND d.fare - p.fare IS NOT NULL) AS donor,
           (SELECT d.embarked FROM known d WHERE d.pclass = p.pclass
            GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1) AS class_mode,
           (SELECT d.embarked FROM known d GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1) AS overall
    FROM train_passengers p
    WHERE embarked IS NULL
), filled AS (
    SELECT * FROM known
    UNION ALL
    SELECT passenger_id, pclass, fare, coalesce(donor.port, class_mode, overall, 'S') FROM train_offers
), test_offers AS (
    SELECT 'test' AS dataset, passenger_id, pclass, fare,
           (SELECT min({gap: abs(d.fare - p.fare), id: d.passenger_id, port: d.embarked})
            FROM filled d WHERE d.pclass = p.pclass AND d.fare - p.fare IS NOT NULL) AS donor,
           (SELECT d.embarked FROM filled d WHERE d.pclass = p.pclass
            GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1) AS class_mode,
           (SELECT d.embarked FROM filled d GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1) AS overall
    FROM test_passengers p
    WHERE embarked IS NULL
)
SELECT dataset, passenger_id, coalesce(donor.port, class_mode, overall, 'S') AS embarked,
       CASE WHEN donor IS NOT NULL THEN 'nearest' WHEN class_mode IS NOT NULL THEN 'class_mode'
            WHEN overall IS NOT NULL THEN 'overall_mode' ELSE 'default' END AS filled_by,
       donor.id AS donor_id
FROM (SELECT * FROM train_offers UNION ALL SELECT * FROM test_offers)
