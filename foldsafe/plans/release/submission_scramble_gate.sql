WITH counted AS (
    SELECT file_name, sex, if(survived IN (0, 1) AND sex IS NOT NULL, survived, NULL) AS survived
    FROM submission_rows LEFT JOIN test_passengers USING (passenger_id)
), leads AS (
    SELECT file_name, count(survived) AS n_rows,
           avg(survived) FILTER (sex = 'female') - avg(survived) FILTER (sex <> 'female') AS womens_lead,
           (SELECT avg(survived) FILTER (sex = 'female') - avg(survived) FILTER (sex <> 'female')
            FROM train_passengers) AS known_lead
    FROM counted
    GROUP BY file_name
)
SELECT *, coalesce(womens_lead / nullif(known_lead, 0) >= 0.5, false) AS passed
FROM leads
