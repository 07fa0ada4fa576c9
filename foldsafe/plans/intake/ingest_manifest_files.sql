WITH lines AS (
    SELECT DISTINCT * FROM manifest_lines
), good_files AS (
    SELECT delivery_id, file_name
    FROM lines
    WHERE line_no = 1 AND raw_line = CASE file_name
        WHEN 'train.csv' THEN 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'
        WHEN 'test.csv' THEN 'PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked' END
), split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1) AS pieces
    FROM lines SEMI JOIN good_files USING (delivery_id, file_name)
    WHERE line_no > 1 AND len(regexp_extract_all(raw_line, '"')) % 2 = 0
), unquoted AS (
    SELECT *, [
        nullif(regexp_replace(
            CASE WHEN regexp_full_match(p, '\s*".*"\s*')
                 THEN replace(regexp_extract(p, '"(.*)"', 1), '""', '"') ELSE p END,
            '^\s+|\s+$', '', 'g'), '')
        FOR p IN pieces] AS cells
    FROM split
), aligned AS (
    SELECT *, CASE file_name WHEN 'train.csv' THEN cells ELSE cells[:1] || ['0'] || cells[2:] END AS f
    FROM unquoted
), typed AS (
    SELECT delivery_id, file_name, line_no,
           try_cast(f[1] AS BIGINT) AS passenger_id, try_cast(f[2] AS BIGINT) AS survived,
           try_cast(f[3] AS BIGINT) AS pclass, f[4] AS full_name, lower(f[5]) AS sex,
           try_cast(f[6] AS DOUBLE) AS age, try_cast(f[7] AS BIGINT) AS sibsp,
           try_cast(f[8] AS BIGINT) AS parch, f[9] AS ticket, try_cast(f[10] AS DOUBLE) AS fare,
           f[11] AS cabin, f[12] AS embarked
    FROM aligned
    WHERE len(f) = 12
      AND regexp_full_match(f[1] || f[2] || f[3] || f[7] || f[8], '[0-9]+')
      AND regexp_full_match(coalesce(f[6], '0'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
      AND regexp_full_match(coalesce(f[10], '0'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
)
SELECT * REPLACE (CASE file_name WHEN 'train.csv' THEN survived END AS survived)
FROM typed
WHERE survived IN (0, 1) AND pclass IN (1, 2, 3)
  AND passenger_id IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL
  AND full_name IS NOT NULL AND sex IS NOT NULL AND ticket IS NOT NULL
