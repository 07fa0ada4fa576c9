WITH pooled AS (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
), parsed AS (
    SELECT *, regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) AS written,
           if(written IN ('Mr', 'Miss', 'Mrs', 'Master'), written, 'Rare') AS title,
           regexp_replace(split_part(full_name, ',', 1), '^\s+|\s+$', '', 'g') AS surname,
           CASE WHEN age IS NULL OR age <= -0.5 THEN 'Missing' WHEN age <= 12 THEN 'Child'
                WHEN age <= 18 THEN 'Teen' WHEN age <= 49.999999 THEN 'Adult' ELSE 'Senior' END
               AS age_band,
           sibsp + parch + 1 AS family_size,
           -- The fare as Spark writes it, such as 1.0E-9 for 1e-09.
           regexp_replace(
               regexp_replace(if(fare = 0, 0, coalesce(fare, -1))::VARCHAR, '^(-?\d)e', '\1.0e'),
               'e\+?(-?)0*', 'E\1') AS fare_text
    FROM pooled
)
SELECT dataset, passenger_id, title,
       list_position(['Mr', 'Miss', 'Mrs', 'Master', 'Rare'], title) - 1 AS title_code, surname,
       nullif(regexp_extract(upper(cabin), '^[UABCDEFGT]'), '') AS raw_deck,
       (cabin IS NOT NULL)::INT AS has_cabin,
       upper(replace(
           coalesce(nullif(regexp_extract(ticket, '^\s*([A-Za-z/.]+)', 1), ''), 'NUMERIC'), '.', ''
       )) AS ticket_prefix,
       family_size,
       CASE WHEN family_size = 1 THEN 'Alone' WHEN family_size <= 4 THEN 'Small' ELSE 'Large' END
           AS family_category,
       (family_size = 1)::INT AS is_alone, age_band,
       (sex = 'female' AND title = 'Mrs' AND parch > 0)::INT AS is_mother,
       if(sex = 'female' OR title = 'Master' OR (sex = 'male' AND age <= 18), 1, 0) AS is_protected,
       if(sex = 'female' OR title = 'Master' OR age <= 14,
          [0.91, 0.91, 0.49][pclass], [0.37, 0.15, 0.13][pclass])::DOUBLE AS survival_prior,
       sex || '_' || pclass AS sex_pclass, title || '_' || sex AS title_sex,
       array_to_string([length(part) || ':' || part FOR part IN
           [surname, ticket, fare_text, coalesce(embarked, '')]], '|'
       ) AS group_id
FROM parsed
