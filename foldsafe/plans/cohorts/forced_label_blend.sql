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
), means AS (
    SELECT passenger_id,
           avg(if(isfinite(COLUMNS('boost_|forest|neural'))
                  AND COLUMNS('boost_|forest|neural') BETWEEN 0 AND 1,
                  COLUMNS('boost_|forest|neural'), NULL))
    FROM (SELECT DISTINCT * FROM test_scores)
    GROUP BY passenger_id
)
SELECT passenger_id,
       round(0.35 * coalesce(boost_a, 0) + 0.30 * coalesce(boost_c, 0) + 0.20 * coalesce(boost_b, 0)
             + 0.10 * coalesce(forest, 0) + 0.05 * coalesce(neural, 0), 9) AS probability,
       (probability >= 0.5)::INT AS model_label, fate::INT AS forced_label,
       coalesce(forced_label, model_label) AS survived
FROM test_passengers LEFT JOIN means USING (passenger_id) LEFT JOIN labelled USING (passenger_id)
