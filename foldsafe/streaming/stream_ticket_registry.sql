WITH cleaned AS (
    SELECT *, regexp_replace(ticket, '^\s+|\s+$', '', 'g') AS ticket_key,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass
               AS family_key,
           regexp_full_match(lower(sex), '\s*female\s*') AS female,
           female OR coalesce(age, 28) <= 14 OR (contains(full_name, '.')
               AND regexp_matches(full_name, '^[^,]*,\s*Master\s*([.,]|$)')) AS protected
    FROM manifest_updates
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT ticket_key AS ticket, count(*) AS n_members, count(*) FILTER (survived = 1) AS n_survived,
       count(*) FILTER (protected) AS n_protected,
       count(*) FILTER (protected AND survived = 1) AS n_protected_survived,
       CASE WHEN n_protected = 0 THEN 'none' WHEN n_protected_survived = n_protected THEN 'survived'
            WHEN n_protected_survived = 0 THEN 'perished' ELSE 'mixed' END AS protected_consensus
FROM cleaned
WHERE survived IS NOT NULL
GROUP BY ticket_key
