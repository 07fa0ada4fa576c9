WITH pure AS (
    SELECT ticket, min(survived) AS fate, count(*) AS n_supporters
    FROM train_passengers
    WHERE sex = 'female' OR age < 14 OR contains(full_name, 'Master.')
    GROUP BY ticket
    HAVING count(DISTINCT survived) = 1
), labelled AS (
    SELECT passenger_id, ticket, fate, n_supporters
    FROM test_passengers JOIN pure USING (ticket)
    WHERE sex = 'female' OR age < 14 OR contains(full_name, 'Master.')
)
SELECT 'train' AS origin, passenger_id, ticket, survived, NULL::BIGINT AS n_supporters
FROM train_passengers
UNION ALL
SELECT 'pseudo', * FROM labelled
