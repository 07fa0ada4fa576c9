WITH folded AS (
    SELECT t.*, o.fold FROM train_passengers t JOIN oof_scores o USING (passenger_id)
), cleaned AS (
    SELECT *, regexp_replace(ticket, '^\s+|\s+$', '', 'g') AS ticket_key,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass
               AS family_key,
           regexp_full_match(lower(sex), '\s*female\s*') AS female,
           female OR coalesce(age, 28) <= 14 OR (contains(full_name, '.')
               AND regexp_matches(full_name, '^[^,]*,\s*Master\s*([.,]|$)')) AS protected
    FROM folded
), rated AS (
    SELECT *,
           (SELECT avg(o.survived) FROM cleaned o
            WHERE o.fold <> p.fold AND o.ticket_key = p.ticket_key AND o.protected) AS ticket_rate,
           (SELECT count(*) >= 2 AND min(o.survived) = 1 FROM cleaned o
            WHERE o.fold <> p.fold AND o.ticket_key = p.ticket_key) AS whole_party,
           (SELECT avg(o.survived) FROM cleaned o
            WHERE o.fold <> p.fold AND o.family_key = p.family_key AND o.protected) AS family_rate
    FROM cleaned p
), decided AS (
    SELECT fold, survived, count(*) OVER (PARTITION BY fold) AS fold_size,
           CASE WHEN protected AND ticket_rate IN (0, 1) THEN ('ticket_protected', ticket_rate, 'HIGH')
                WHEN NOT protected AND whole_party THEN ('ticket_all', 1, 'HIGH')
                WHEN protected AND family_rate IN (0, 1) THEN ('family_protected', family_rate, 'HIGH')
                WHEN female AND pclass < 3 THEN ('female_upper', 1, 'MEDIUM')
                WHEN NOT protected AND pclass > 1 THEN ('male_lower', 0, 'MEDIUM')
                ELSE ('borderline', (pclass = 1)::INT, 'AMBIGUOUS') END AS decision
    FROM rated
)
SELECT fold, decision[1] AS rule_name, decision[3] AS confidence, count(*) AS n_rows,
       100 * count(*) / max(fold_size) AS percent_of_fold,
       count(*) FILTER (decision[2] = 1) AS n_predicted_ones,
       count(*) FILTER (decision[2] = survived) AS n_correct, n_correct / n_rows AS accuracy
FROM decided
GROUP BY 1, 2, 3
