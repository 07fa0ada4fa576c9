WITH texts AS (
    SELECT unnest(['full_name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name,
           unnest([full_name, sex, ticket, cabin, embarked]) AS v
    FROM (SELECT * FROM train_passengers UNION ALL BY NAME SELECT NULL AS passenger_id)
), counts AS (
    SELECT column_name, v, count(v) AS n FROM texts GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_known, count(v) AS n_distinct,
       first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
FROM counts
GROUP BY ALL
