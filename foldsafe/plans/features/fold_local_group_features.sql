WITH folded AS (
    SELECT t.*, o.fold FROM train_passengers t JOIN oof_scores o USING (passenger_id)
), splits AS (
    SELECT *, unnest((SELECT list(DISTINCT fold) FROM folded)) AS held_out_fold FROM folded
), decked AS (
    SELECT *, nullif(regexp_extract(upper(cabin), '^[UABCDEFGT]'), '') AS own_deck,
           fold = held_out_fold AS is_validation
    FROM splits
), tickets AS (
    SELECT held_out_fold, ticket, count(*) AS n, arg_min(own_deck, passenger_id) AS donor_deck
    FROM decked
    WHERE NOT is_validation
    GROUP BY ALL
), priced AS (
    SELECT *, coalesce(n, 1) AS ticket_frequency, fare / ticket_frequency AS unit_fare
    FROM decked LEFT JOIN tickets USING (held_out_fold, ticket)
), quintiles AS (
    SELECT held_out_fold,
           list_sort(list_distinct(quantile_cont(unit_fare, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS edges
    FROM priced
    WHERE NOT is_validation
    GROUP BY ALL
)
SELECT held_out_fold, passenger_id, is_validation, ticket_frequency, unit_fare,
       CASE WHEN len(edges) > 1 AND unit_fare BETWEEN edges[1] AND edges[-1]
            THEN ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
                greatest(len([e FOR e IN edges IF e < unit_fare]), 1)] END AS fare_bin,
       coalesce(own_deck, donor_deck, 'U') AS deck
FROM priced LEFT JOIN quintiles USING (held_out_fold)
