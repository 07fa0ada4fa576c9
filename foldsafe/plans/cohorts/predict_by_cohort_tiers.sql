WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), cleaned AS (
    SELECT *, regexp_replace(ticket, '^\s+|\s+$', '', 'g') AS ticket_key,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass
               AS family_key,
           regexp_full_match(lower(sex), '\s*female\s*') AS female,
           female OR coalesce(age, 28) <= 14 OR (contains(full_name, '.')
               AND regexp_matches(full_name, '^[^,]*,\s*Master\s*([.,]|$)')) AS protected
    FROM pooled
), rated AS (
    SELECT *, avg(survived) FILTER (protected) OVER by_ticket AS ticket_rate,
           count(survived) FILTER (protected) OVER by_ticket AS ticket_peers,
           count(survived) OVER by_ticket AS party,
           party >= 2 AND min(survived) OVER by_ticket = 1 AS whole_party,
           avg(survived) FILTER (protected) OVER by_family AS family_rate,
           count(survived) FILTER (protected) OVER by_family AS family_peers
    FROM cleaned
    WINDOW by_ticket AS (PARTITION BY ticket_key), by_family AS (PARTITION BY family_key)
), decided AS (
    SELECT *,
           CASE WHEN protected AND ticket_rate IN (0, 1) THEN ('ticket_protected', ticket_rate, 'HIGH')
                WHEN NOT protected AND whole_party THEN ('ticket_all', 1, 'HIGH')
                WHEN protected AND family_rate IN (0, 1) THEN ('family_protected', family_rate, 'HIGH')
                WHEN female AND pclass < 3 THEN ('female_upper', 1, 'MEDIUM')
                WHEN NOT protected AND pclass > 1 THEN ('male_lower', 0, 'MEDIUM')
                ELSE ('borderline', (pclass = 1)::INT, 'AMBIGUOUS') END AS decision,
           if(decision[2] = 1, 'survived', 'perished') AS fate
    FROM rated
    WHERE dataset = 'test'
)
SELECT passenger_id, decision[2]::INT AS prediction, decision[1] AS rule_name,
       decision[3] AS confidence,
       CASE rule_name
           WHEN 'ticket_protected' THEN format(
               'In ticket {}, the women and children with a known outcome ({}) all {}.',
               ticket_key, ticket_peers, fate)
           WHEN 'ticket_all' THEN format(
               'In ticket {}, the members with a known outcome ({}) all survived.', ticket_key, party)
           WHEN 'family_protected' THEN format(
               'In family {}, the women and children with a known outcome ({}) all {}.',
               family_key, family_peers, fate)
           WHEN 'female_upper' THEN format('Most women in class {} survive.', pclass)
           WHEN 'male_lower' THEN format('Few men in class {} survive.', pclass)
           ELSE format('No cohort settles it, so class {} decides.', pclass) END AS explanation
FROM decided
