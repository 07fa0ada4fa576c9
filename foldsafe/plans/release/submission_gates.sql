WITH observed AS (
    SELECT file_name,
           (count(*) - (SELECT count(*) FROM test_passengers))::DOUBLE AS row_count,
           if(min(passenger_id) = (SELECT min(passenger_id) FROM test_passengers), 0, 1)
               + if(max(passenger_id) = (SELECT max(passenger_id) FROM test_passengers), 0, 1) AS id_range,
           (SELECT count(*) FROM test_passengers) - count(DISTINCT passenger_id) FILTER (known)
               AS missing_ids,
           count(DISTINCT passenger_id) FILTER (NOT known) AS unknown_ids,
           count(DISTINCT passenger_id) FILTER (copies > 1) AS repeated_ids,
           2 * count(*) - count(passenger_id) - count(survived) AS null_cells,
           count(*) FILTER (survived NOT IN (0, 1)) AS bad_labels,
           avg(if(survived = 1, 1, 0)) AS positive_band,
           avg(if(survived = 1, 1, 0)) AS drift
    FROM (SELECT *, passenger_id IN (SELECT passenger_id FROM test_passengers) AS known,
                 count(*) OVER (PARTITION BY file_name, passenger_id) AS copies
          FROM submission_rows)
    GROUP BY file_name
)
SELECT file_name, check_name, observed,
       CASE check_name WHEN 'positive_band' THEN observed BETWEEN 152 / 418 AND 165 / 418
                       WHEN 'drift' THEN observed BETWEEN 0.328 AND 0.428
                       ELSE observed = 0 END AS passed
FROM (UNPIVOT observed ON COLUMNS(* EXCLUDE (file_name)) INTO NAME check_name VALUE observed)
