WITH cleaned AS (
    SELECT *, regexp_replace(ticket, '^\s+|\s+$', '', 'g') AS ticket_key,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass
               AS family_key,
           regexp_full_match(lower(sex), '\s*female\s*') AS female,
           female OR coalesce(age, 28) <= 14 OR (contains(full_name, '.')
               AND regexp_matches(full_name, '^[^,]*,\s*Master\s*([.,]|$)')) AS protected
    FROM train_passengers
), members AS (
    SELECT unnest(['ticket', 'family']) AS cohort_kind, unnest([ticket_key, family_key]) AS cohort_key,
           survived, protected
    FROM cleaned
)
SELECT cohort_kind, cohort_key, count(*) AS n_members, count(*) FILTER (protected) AS n_protected,
       avg(survived) AS survival_rate, avg(survived) FILTER (protected) AS protected_rate,
       CASE survival_rate WHEN 1 THEN 'survived' WHEN 0 THEN 'perished' ELSE 'mixed' END AS consensus,
       CASE WHEN n_protected = 0 THEN 'none' WHEN protected_rate = 1 THEN 'survived'
            WHEN protected_rate = 0 THEN 'perished' ELSE 'mixed' END AS protected_consensus
FROM members
GROUP BY cohort_kind, cohort_key
