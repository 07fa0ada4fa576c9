WITH cleaned AS (
    SELECT *, regexp_replace(ticket, '^\s+|\s+$', '', 'g') AS ticket_key,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass
               AS family_key,
           regexp_full_match(lower(sex), '\s*female\s*') AS female,
           female OR coalesce(age, 28) <= 14 OR (contains(full_name, '.')
               AND regexp_matches(full_name, '^[^,]*,\s*Master\s*([.,]|$)')) AS protected
    FROM (SELECT DISTINCT * FROM manifest_updates WHERE survived IS NULL
          UNION ALL BY NAME
          SELECT * FROM train_passengers)
), members AS (
    SELECT * FROM cleaned WHERE update_id IS NULL
), rated AS (
    SELECT *,
           (SELECT avg(o.survived) FROM members o WHERE o.passenger_id <> p.passenger_id
                AND o.ticket_key = p.ticket_key AND o.protected) AS ticket_rate,
           (SELECT count(*) >= 2 AND min(o.survived) = 1 FROM members o
            WHERE o.passenger_id <> p.passenger_id AND o.ticket_key = p.ticket_key) AS whole_party,
           (SELECT avg(o.survived) FROM members o WHERE o.passenger_id <> p.passenger_id
                AND o.family_key = p.family_key AND o.protected) AS family_rate
    FROM cleaned p
    WHERE update_id IS NOT NULL
), decided AS (
    SELECT *,
           CASE WHEN protected AND ticket_rate IN (0, 1) THEN ('ticket_protected', ticket_rate, 'HIGH')
                WHEN NOT protected AND whole_party THEN ('ticket_all', 1, 'HIGH')
                WHEN protected AND family_rate IN (0, 1) THEN ('family_protected', family_rate, 'HIGH')
                WHEN female AND pclass < 3 THEN ('female_upper', 1, 'MEDIUM')
                WHEN NOT protected AND pclass > 1 THEN ('male_lower', 0, 'MEDIUM')
                ELSE ('borderline', (pclass = 1)::INT, 'AMBIGUOUS') END AS decision
    FROM rated
)
SELECT update_id, passenger_id, decision[2]::INT AS prediction, decision[1] AS rule_name,
       decision[3] AS confidence
FROM decided
