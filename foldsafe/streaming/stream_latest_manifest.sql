SELECT passenger_id, update_id, changed_at, survived, pclass, full_name, sex, age, sibsp, parch,
       ticket, fare, cabin, embarked,
       count(DISTINCT update_id) OVER (PARTITION BY passenger_id) AS n_versions
FROM manifest_updates
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1
