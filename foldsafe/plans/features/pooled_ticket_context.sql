WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), tickets AS (
    SELECT ticket, count(*) AS group_size, avg((sex = 'female')::INT) AS female_ratio,
           avg(if(age < 14, 1, 0)) AS child_ratio,
           first(cabin ORDER BY dataset DESC, passenger_id) FILTER (cabin IS NOT NULL) AS first_cabin
    FROM pooled
    GROUP BY ticket
)
SELECT dataset, passenger_id, group_size, female_ratio, child_ratio,
       upper(coalesce(nullif(regexp_extract(cabin, '^[A-Za-z]'), ''),
                      nullif(regexp_extract(first_cabin, '^[A-Za-z]'), ''), 'U')) AS deck,
       strpos('ABCDEFGT', deck)::INT AS deck_code,
       (pclass = 1 AND sex <> 'female' AND sibsp + parch = 0 AND deck_code > 0)::INT
           AS first_class_solo_male
FROM pooled JOIN tickets USING (ticket)
