WITH RECURSIVE reports AS (
    SELECT DISTINCT *, if(json_valid(report_json), report_json, NULL)::JSON AS doc FROM run_reports
), runs AS (
    SELECT report_id, experiment_id,
           row_number() OVER (PARTITION BY experiment_id ORDER BY written_at, report_id) AS turn,
           if(json_type(doc, '$.stacker.accuracy') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(doc ->> '$.stacker.accuracy' AS DOUBLE), NULL) AS stated,
           if(json_type(doc) = 'OBJECT', coalesce(stated, 0), NULL) AS accuracy,
           if(json_type(doc, '$.submission.survival_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(doc ->> '$.submission.survival_rate' AS DOUBLE), NULL) AS survival_rate,
           coalesce(survival_rate BETWEEN 0.328 AND 0.428, false) AS steady
    FROM reports
    WHERE report_name = 'stacking_results'
), baselines (experiment_id, turn, baseline_before) AS (
    SELECT DISTINCT experiment_id, 1::BIGINT, 0.818::DOUBLE FROM runs
    UNION ALL
    SELECT experiment_id, turn + 1, if(steady AND accuracy >= baseline_before, accuracy, baseline_before)
    FROM baselines JOIN runs USING (experiment_id, turn)
)
SELECT report_id, experiment_id, accuracy, survival_rate, baseline_before,
       CASE WHEN accuracy IS NULL THEN 'unreadable' WHEN NOT steady THEN 'drift'
            WHEN accuracy < baseline_before THEN 'degraded' ELSE 'passed' END AS verdict,
       if(verdict = 'passed', accuracy, baseline_before) AS baseline_after
FROM runs JOIN baselines USING (experiment_id, turn)
