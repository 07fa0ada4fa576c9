WITH folded AS (
    SELECT t.*, o.fold FROM train_passengers t JOIN oof_scores o USING (passenger_id)
), splits AS (
    SELECT *, unnest((SELECT list(DISTINCT fold) FROM folded)) AS held_out_fold FROM folded
), priced AS (
    SELECT *, regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') AS surname,
           fare / greatest(
               count(*) FILTER (fold <> held_out_fold) OVER (PARTITION BY held_out_fold, ticket), 1
           ) AS unit_fare
    FROM splits
), held_out AS (
    SELECT * FROM priced WHERE fold = held_out_fold
), fitting AS (
    SELECT * FROM priced WHERE fold <> held_out_fold
), by_family AS (
    SELECT p.passenger_id, count(*) AS n, max(o.survived) AS best
    FROM held_out p JOIN fitting o USING (held_out_fold, surname)
    WHERE p.unit_fare IS NOT DISTINCT FROM o.unit_fare
    GROUP BY ALL
), by_ticket AS (
    SELECT p.passenger_id, count(*) AS n, max(o.survived) AS best
    FROM held_out p JOIN fitting o USING (held_out_fold, ticket)
    GROUP BY ALL
)
SELECT passenger_id, fold,
       CASE WHEN f.n > 0 THEN 'family' WHEN t.n > 0 THEN 'ticket' ELSE 'none' END AS matched_by,
       coalesce(f.n, t.n, 0) AS n_peers, coalesce(f.best, t.best, 0.5)::DOUBLE AS cohort_outcome
FROM held_out LEFT JOIN by_family f USING (passenger_id) LEFT JOIN by_ticket t USING (passenger_id)
