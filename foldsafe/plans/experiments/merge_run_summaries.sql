WITH reports AS (
    SELECT DISTINCT *, if(json_valid(report_json), report_json, NULL)::JSON AS doc FROM run_reports
), summaries AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS readable, (written_at, report_id) AS version
    FROM reports
    WHERE report_name = 'submission_summary'
), merged AS (
    SELECT experiment_id, count(*) FILTER (readable) AS n_merged,
           count(*) FILTER (NOT readable) AS n_unreadable,
           arg_max(doc -> '$.optimal_threshold', version) AS threshold,
           arg_max(doc -> '$.generated_at', version) AS moment,
           arg_max(doc -> '$.rows', version) AS size,
           arg_max(doc -> '$.submissions', version) AS paths
    FROM (SELECT DISTINCT experiment_id FROM reports) LEFT JOIN summaries USING (experiment_id)
    GROUP BY experiment_id
)
SELECT experiment_id, n_merged, n_unreadable,
       if(json_type(threshold) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(threshold AS DOUBLE), 0.5)
           AS optimal_threshold,
       if(json_type(moment) = 'VARCHAR', moment ->> '$', NULL) AS generated_at,
       if(json_type(size) IN ('BIGINT', 'UBIGINT'), try_cast(size AS BIGINT), NULL) AS n_rows,
       if(json_type(paths, '$.final_blend') = 'VARCHAR', paths ->> '$.final_blend', NULL)
           AS final_blend_path
FROM merged
