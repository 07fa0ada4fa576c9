WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), priced AS (
    SELECT *, regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') AS surname,
           fare / greatest(count(survived) OVER (PARTITION BY ticket), 1) AS unit_fare
    FROM pooled
), by_family AS (
    SELECT p.dataset, p.passenger_id, count(*) AS n, max(o.survived) AS best
    FROM priced p JOIN priced o ON p.surname = o.surname AND p.unit_fare IS NOT DISTINCT FROM o.unit_fare
    WHERE o.dataset = 'train' AND (p.dataset = 'test' OR p.passenger_id <> o.passenger_id)
    GROUP BY ALL
), by_ticket AS (
    SELECT p.dataset, p.passenger_id, count(*) AS n, max(o.survived) AS best
    FROM priced p JOIN priced o USING (ticket)
    WHERE o.dataset = 'train' AND (p.dataset = 'test' OR p.passenger_id <> o.passenger_id)
    GROUP BY ALL
)
SELECT dataset, passenger_id,
       CASE WHEN f.n > 0 THEN 'family' WHEN t.n > 0 THEN 'ticket' ELSE 'none' END AS matched_by,
       coalesce(f.n, t.n, 0) AS n_peers, coalesce(f.best, t.best, 0.5)::DOUBLE AS cohort_outcome
FROM priced
LEFT JOIN by_family f USING (dataset, passenger_id)
LEFT JOIN by_ticket t USING (dataset, passenger_id)
