WITH parsed AS (
    SELECT ticket, coalesce(cabin, '(missing)') AS cabin,
           coalesce(nullif(upper(regexp_replace(ticket, '[0-9./\s]', '', 'g')), ''), 'NUMERIC')
               AS ticket_prefix,
           if(regexp_matches(full_name, ',[^.]*\.'),
              regexp_extract(full_name, ',\s*([^.]*?)\s*\.', 1), 'Unknown') AS title,
           coalesce(nullif(regexp_extract(cabin, '\S'), ''), 'Unknown') AS deck
    FROM train_passengers
)
SELECT subject, category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, category)::INT AS rank_no
FROM (UNPIVOT parsed ON COLUMNS(*) INTO NAME subject VALUE category)
GROUP BY subject, category
QUALIFY rank_no <= 20 OR subject IN ('title', 'deck')
