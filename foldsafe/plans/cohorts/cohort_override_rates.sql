WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), keyed AS (
    SELECT *, regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') || '_' || pclass || '_'
               || coalesce(embarked, 'S') AS family_key,
           coalesce(sex = 'female' OR age < 15
                    OR regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) = 'Master', false) AS protected
    FROM pooled
), members AS (
    SELECT unnest(['ticket', 'family']) AS cohort_kind, unnest([ticket, family_key]) AS cohort_key,
           survived, protected
    FROM keyed
)
SELECT cohort_kind, cohort_key, count(*) AS n_members, count(survived) AS n_train,
       count(survived) FILTER (protected) AS n_protected,
       coalesce(avg(survived) FILTER (protected), avg(survived)) AS survival_rate,
       survival_rate IN (0, 1) AS decisive
FROM members
GROUP BY cohort_kind, cohort_key
HAVING n_members > 1 AND n_train > 0
