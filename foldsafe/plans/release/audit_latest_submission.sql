WITH newest AS (
    SELECT file_name
    FROM submission_rows
    WHERE file_name GLOB 'submission_final_blend_*.csv'
    ORDER BY written_at DESC, file_name DESC
    LIMIT 1
)
SELECT file_name, count(*) AS n_rows, min(passenger_id) AS min_id, max(passenger_id) AS max_id,
       2 * count(*) - count(passenger_id) - count(survived) AS null_cells,
       count(*) FILTER (survived = 0) AS n_zeros, count(*) FILTER (survived = 1) AS n_ones,
       avg(survived) AS survival_rate,
       null_cells = 0 AND [n_rows, min_id, max_id] IS NOT DISTINCT FROM
           (SELECT [count(*), min(passenger_id), max(passenger_id)] FROM test_passengers) AS passed,
       (sum(('0x' || md5(concat(passenger_id, ',', survived))[:12])::BIGINT) % (1::BIGINT << 48))::BIGINT
           AS checksum
FROM submission_rows SEMI JOIN newest USING (file_name)
GROUP BY file_name
