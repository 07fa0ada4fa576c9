WITH stored AS (
    SELECT * FROM train_passengers
    UNION ALL BY NAME
    SELECT * FROM test_passengers ANTI JOIN train_passengers USING (passenger_id)
), winners AS (
    SELECT * EXCLUDE (update_id, received_at)
    FROM manifest_updates
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS change_kind FROM stored ANTI JOIN winners USING (passenger_id)
    UNION ALL BY NAME
    SELECT *, if(passenger_id IN (SELECT passenger_id FROM stored), 'updated', 'inserted') AS change_kind
    FROM winners
)
SELECT passenger_id, survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin,
       embarked, change_kind, changed_at
FROM merged
