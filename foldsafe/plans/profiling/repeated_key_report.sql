WITH by_key (table_name, n, variants) AS (
    SELECT 'train_passengers', count(*), count(DISTINCT t) FROM train_passengers t GROUP BY passenger_id
    UNION ALL
    SELECT 'test_passengers', count(*), count(DISTINCT t) FROM test_passengers t GROUP BY passenger_id
    UNION ALL
    SELECT 'manifest_updates', count(*), count(DISTINCT t) FROM manifest_updates t GROUP BY passenger_id
    UNION ALL
    SELECT 'test_scores', count(*), count(DISTINCT t) FROM test_scores t GROUP BY passenger_id, bag
    UNION ALL
    SELECT 'submission_rows', count(*), count(DISTINCT t) FROM submission_rows t
    GROUP BY file_name, passenger_id
    UNION ALL
    SELECT unnest(['train_passengers', 'test_passengers', 'manifest_updates', 'test_scores',
                   'submission_rows']), 0, 0
)
SELECT table_name, sum(n)::BIGINT AS n_rows, sum(n - variants)::BIGINT AS duplicate_rows,
       count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       max(n) AS max_rows_per_key, max(n) <= 1 AS keys_unique
FROM by_key
GROUP BY ALL
