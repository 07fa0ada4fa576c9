WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), categories AS (
    SELECT dataset, unnest(['sex', 'pclass', 'embarked']) AS column_name,
           coalesce(unnest([sex, pclass::VARCHAR, embarked]), '(missing)') AS category
    FROM pooled
)
SELECT column_name, category,
       count(*) FILTER (dataset = 'train') AS n_train,
       count(*) FILTER (dataset = 'test') AS n_test,
       n_train / (SELECT nullif(count(*), 0) FROM train_passengers) AS train_share,
       n_test / (SELECT nullif(count(*), 0) FROM test_passengers) AS test_share
FROM categories
GROUP BY column_name, category
