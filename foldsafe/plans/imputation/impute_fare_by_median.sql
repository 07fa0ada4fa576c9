WITH offers AS (
    SELECT passenger_id, [
        {fare: fare, filled_by: 'known', n: 0},
        (SELECT {fare: median(d.fare), filled_by: 'class_port', n: count(d.fare)}
         FROM train_passengers d WHERE d.pclass = p.pclass AND d.embarked = p.embarked),
        (SELECT {fare: median(d.fare), filled_by: 'class', n: count(d.fare)}
         FROM train_passengers d WHERE d.pclass = p.pclass),
        (SELECT {fare: median(d.fare), filled_by: 'overall', n: count(d.fare)} FROM train_passengers d)
    ] AS options
    FROM test_passengers p
)
SELECT passenger_id, taken.fare AS fare, coalesce(taken.filled_by, 'none') AS filled_by,
       coalesce(taken.n, 0) AS n_donors
FROM (SELECT *, [o FOR o IN options IF o.fare IS NOT NULL][1] AS taken FROM offers)
