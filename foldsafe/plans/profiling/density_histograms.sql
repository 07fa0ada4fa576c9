WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), measured AS (
    UNPIVOT (SELECT dataset, age, fare FROM pooled) ON age, fare INTO NAME column_name VALUE v
), layouts AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
           ceil(greatest(log2(count(*)) + 1,
                         (hi - lo) * pow(count(*), 1 / 3) / nullif(2 * iqr, 0))) AS k
    FROM measured
    GROUP BY column_name
), binned AS (
    SELECT dataset, column_name,
           if(hi = lo, 0, least(floor((v - lo) * k / (hi - lo)), k - 1))::BIGINT AS bin_no,
           if(hi = lo, 1, (hi - lo) / k) AS bin_width,
           if(hi = lo, lo - 0.5, lo + bin_no * bin_width) AS bin_start,
           count(*) OVER (PARTITION BY dataset, column_name) AS n
    FROM measured JOIN layouts USING (column_name)
)
SELECT dataset, column_name, bin_no, bin_start, bin_width, count(*) AS n_rows,
       count(*) / (n * bin_width) AS density
FROM binned
GROUP BY dataset, column_name, bin_no, bin_start, bin_width, n
