WITH keyed AS (
    SELECT *, regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass || '_'
               || coalesce(embarked, 'S') AS family_key,
           coalesce(sex = 'female' OR age < 15
                    OR regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) = 'Master', false) AS protected
    FROM train_passengers JOIN oof_scores USING (passenger_id)
), rated AS (
    SELECT *,
           (SELECT coalesce(avg(if(o.protected, o.survived, NULL)), avg(o.survived)) FROM keyed o
            WHERE o.fold <> p.fold AND o.ticket = p.ticket) AS ticket_rate,
           (SELECT coalesce(avg(if(o.protected, o.survived, NULL)), avg(o.survived)) FROM keyed o
            WHERE o.fold <> p.fold AND o.family_key = p.family_key) AS family_rate
    FROM keyed p
    WHERE isfinite(boost_a) AND boost_a BETWEEN 0 AND 1
), judged AS (
    SELECT fold,
           CASE WHEN protected AND ticket_rate IN (0, 1) THEN 'ticket'
                WHEN protected AND family_rate IN (0, 1) THEN 'family' ELSE 'model' END AS decided_by,
           CASE decided_by WHEN 'ticket' THEN ticket_rate WHEN 'family' THEN family_rate
                ELSE boost_a END AS probability,
           (boost_a >= 0.5)::INT = survived AS was_right,
           (probability >= 0.5)::INT = survived AS is_right
    FROM rated
)
SELECT fold, decided_by, count(*) AS n_rows,
       count(*) FILTER (is_right AND NOT was_right) AS n_mended,
       count(*) FILTER (was_right AND NOT is_right) AS n_spoiled,
       avg(was_right::INT) AS accuracy_before, avg(is_right::INT) AS accuracy_after
FROM judged
GROUP BY fold, decided_by
