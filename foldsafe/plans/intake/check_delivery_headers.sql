WITH required AS (
    SELECT ['Age', 'Cabin', 'Embarked', 'Fare', 'Name', 'Parch', 'PassengerId', 'Pclass', 'Sex',
            'SibSp', 'Survived', 'Ticket'] AS names
), headers AS (
    SELECT delivery_id,
           bool_or(file_name = 'train.csv') AS has_train,
           bool_or(file_name = 'test.csv') AS has_test,
           string_split(max(raw_line) FILTER (file_name = 'train.csv' AND line_no = 1), ',') AS train,
           string_split(max(raw_line) FILTER (file_name = 'test.csv' AND line_no = 1), ',') AS test,
           (SELECT names FROM required) AS names
    FROM manifest_lines
    GROUP BY delivery_id
), checked AS (
    SELECT delivery_id, has_train, has_test,
           coalesce(array_to_string(
               [n FOR n IN names IF NOT list_contains(coalesce(train, []), n)], ','), ''
           ) AS missing_train,
           coalesce(array_to_string(
               [n FOR n IN names IF n <> 'Survived' AND NOT list_contains(coalesce(test, []), n)], ','
           ), '') AS missing_test,
           coalesce([n FOR n IN train IF n NOT IN ('PassengerId', 'Survived')]
                  = [n FOR n IN test IF n NOT IN ('PassengerId', 'Survived')], false) AS same_order,
           missing_train = '' AND missing_test = '' AND same_order AS usable
    FROM headers
)
SELECT *, usable AND delivery_id = (SELECT min(delivery_id) FROM checked WHERE usable) AS chosen
FROM checked
