WITH folded AS (
    SELECT t.*, o.fold FROM train_passengers t JOIN oof_scores o USING (passenger_id)
), titled AS (
    SELECT *, regexp_extract(full_name, ' ([A-Za-z]+)\.', 1) AS written,
           if(written IN ('Mr', 'Miss', 'Mrs', 'Master'), written, 'Rare') AS title
    FROM folded
), offers AS (
    SELECT passenger_id, fold, title, [
        (SELECT {age: median(d.age), filled_by: 'title', n: count(d.age)}
         FROM titled d WHERE d.fold <> p.fold AND d.title = p.title),
        (SELECT {age: median(d.age), filled_by: 'overall', n: count(d.age)}
         FROM titled d WHERE d.fold <> p.fold)
    ] AS options
    FROM titled p
    WHERE age IS NULL
)
SELECT passenger_id, fold, title, taken.age AS age, coalesce(taken.filled_by, 'none') AS filled_by,
       coalesce(taken.n, 0) AS n_donors
FROM (SELECT *, [o FOR o IN options IF o.age IS NOT NULL][1] AS taken FROM offers)
