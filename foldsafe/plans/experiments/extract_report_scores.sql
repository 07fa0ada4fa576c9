WITH reports AS (
    SELECT DISTINCT *, if(json_valid(report_json), report_json, NULL)::JSON AS doc FROM run_reports
), latest AS (
    SELECT *
    FROM reports
    WHERE (report_name, json_type(doc)) IN (('cv_results', 'ARRAY'), ('stacking_results', 'OBJECT'))
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, report_name ORDER BY written_at DESC, report_id DESC) = 1
), entries AS (
    SELECT *, unnest(json_extract(doc, '$[*]')) AS entry,
           unnest(range(json_array_length(doc)::BIGINT)) AS place
    FROM latest
    WHERE report_name = 'cv_results'
), named AS (
    SELECT experiment_id, report_name, entry ->> '$.model' AS model_name, report_id, place,
           [entry -> '$.metrics.accuracy.mean', entry -> '$.metrics.roc_auc.mean',
            entry -> '$.metrics.f1_macro.mean'] AS figures
    FROM entries
    WHERE json_type(entry, '$.model') = 'VARCHAR'
    QUALIFY place = max(place) OVER (PARTITION BY experiment_id, model_name)
    UNION ALL
    SELECT experiment_id, report_name, 'stacking', report_id, 0,
           [doc -> '$.stacker.accuracy', doc -> '$.stacker.roc_auc', doc -> '$.stacker.f1_macro']
    FROM latest
    WHERE report_name = 'stacking_results'
), typed AS (
    SELECT *, [if(json_type(f) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(f AS DOUBLE), NULL)
               FOR f IN figures] AS numbers
    FROM named
)
SELECT experiment_id, report_name, model_name, report_id,
       numbers[1] AS accuracy, numbers[2] AS roc_auc, numbers[3] AS f1_macro,
       report_name = 'cv_results' AND row_number() OVER (
           PARTITION BY experiment_id, report_name
           ORDER BY roc_auc DESC, accuracy DESC, f1_macro DESC, place) = 1 AS is_best
FROM typed
