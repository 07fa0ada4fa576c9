WITH entries AS (
    SELECT file_id, unnest(importances, recursive := true), unnest(range(len(importances))) AS place
    FROM model_files
), worded AS (
    SELECT *, trim(regexp_replace(replace(replace(feature, 'num__', ''), 'cat__', ''), '[\s_]+', ' ', 'g'))
               AS words
    FROM entries
    WHERE feature IS NOT NULL AND isfinite(importance)
), labelled AS (
    SELECT *, coalesce(array_to_string(
               [if(regexp_matches(words[i - 1], '\pL'), lower(words[i]), upper(words[i]))
                FOR i IN range(1, length(words) + 1)], ''), '') AS feature_label
    FROM worded
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY importance DESC, place)::INT AS rank_no,
       feature_label, importance
FROM labelled
WHERE feature_label <> 'Nan'
QUALIFY rank_no <= 15
