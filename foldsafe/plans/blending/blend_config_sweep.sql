WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), keyed AS (
    SELECT *, regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass || '_'
               || coalesce(embarked, 'S') AS family_key,
           coalesce(sex = 'female' OR age < 15
                    OR regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) = 'Master', false) AS protected
    FROM pooled
), rated AS (
    SELECT *,
           coalesce(avg(survived) FILTER (protected) OVER by_ticket, avg(survived) OVER by_ticket)
               AS ticket_rate,
           coalesce(avg(survived) FILTER (protected) OVER by_family, avg(survived) OVER by_family)
               AS family_rate
    FROM keyed
    WINDOW by_ticket AS (PARTITION BY ticket), by_family AS (PARTITION BY family_key)
), overrides AS (
    SELECT passenger_id,
           CASE WHEN protected AND ticket_rate IN (0, 1) THEN 'ticket'
                WHEN protected AND family_rate IN (0, 1) THEN 'family' ELSE 'model' END AS decided_by,
           CASE decided_by WHEN 'ticket' THEN ticket_rate WHEN 'family' THEN family_rate END AS fate
    FROM rated
    WHERE dataset = 'test'
), means AS (
    SELECT passenger_id,
           avg(if(isfinite(COLUMNS('boost_|forest|neural'))
                  AND COLUMNS('boost_|forest|neural') BETWEEN 0 AND 1,
                  COLUMNS('boost_|forest|neural'), NULL))
    FROM (SELECT DISTINCT * FROM test_scores)
    GROUP BY passenger_id
), blends AS (
    SELECT passenger_id, fate, unnest(['A', 'B', 'C']) AS config,
           round(unnest([0.50 * a + 0.40 * f + 0.10 * b,
                         0.45 * a + 0.35 * f + 0.10 * n + 0.10 * b,
                         0.40 * a + 0.45 * f + 0.05 * n + 0.10 * b]), 9) AS blend
    FROM (SELECT *, coalesce(boost_a, 0) AS a, coalesce(forest, 0) AS f, coalesce(neural, 0) AS n,
                 coalesce(boost_b, 0) AS b
          FROM overrides LEFT JOIN means USING (passenger_id))
)
SELECT config, count(*) FILTER (blend >= 0.5) AS ones_before,
       count(*) FILTER (blend < 0.5 AND fate = 1) AS n_raised,
       count(*) FILTER (blend >= 0.5 AND fate = 0) AS n_lowered,
       count(*) FILTER (coalesce(fate, blend) >= 0.5) AS ones_after,
       ones_after / nullif(count(blend), 0) AS survival_rate,
       row_number() OVER (ORDER BY abs(survival_rate - 0.3838), config) = 1 AS selected
FROM (SELECT unnest(['A', 'B', 'C']) AS config) LEFT JOIN blends USING (config)
GROUP BY config
