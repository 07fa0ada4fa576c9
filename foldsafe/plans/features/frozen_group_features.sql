WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), decked AS (
    SELECT *, nullif(regexp_extract(upper(cabin), '^[UABCDEFGT]'), '') AS own_deck FROM pooled
), tickets AS (
    SELECT ticket, count(*) AS n, arg_min(own_deck, passenger_id) AS donor_deck
    FROM decked
    WHERE dataset = 'train'
    GROUP BY ticket
), priced AS (
    SELECT *, coalesce(n, 1) AS ticket_frequency, fare / ticket_frequency AS unit_fare,
           coalesce(own_deck, donor_deck, 'U') AS deck
    FROM decked LEFT JOIN tickets USING (ticket)
), quintiles AS (
    SELECT list_sort(list_distinct(quantile_cont(unit_fare, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS edges
    FROM priced
    WHERE dataset = 'train'
)
SELECT dataset, passenger_id, ticket_frequency, (ticket_frequency > 1)::INT AS is_group, unit_fare,
       CASE WHEN len(edges) > 1 AND unit_fare BETWEEN edges[1] AND edges[-1]
            THEN ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
                greatest(len([e FOR e IN edges IF e < unit_fare]), 1)] END AS fare_bin,
       deck, strpos('ABCDEFGT', deck)::INT AS deck_code,
       CASE WHEN deck <= 'C' THEN 'High' WHEN deck <= 'G' THEN 'Low' ELSE 'U' END AS deck_group,
       ln(1 + greatest(unit_fare, 0)) / pclass AS log_fare_per_class,
       (sibsp + parch + 1) / (pclass * (greatest(coalesce(age, 28), 0) + 1)) AS family_vulnerability,
       sqrt(greatest(unit_fare, 0)) * (4 - pclass) AS fare_class_synergy
FROM (SELECT *, (SELECT edges FROM quintiles) AS edges FROM priced)
