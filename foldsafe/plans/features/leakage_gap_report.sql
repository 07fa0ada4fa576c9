WITH folded AS (
    SELECT t.*, o.fold FROM train_passengers t JOIN oof_scores o USING (passenger_id)
), counted AS (
    SELECT fold, fare,
           (SELECT count(*) FROM folded o WHERE o.ticket = p.ticket AND o.fold <> p.fold) AS n_others,
           (SELECT count(*) FROM train_passengers o WHERE o.ticket = p.ticket)
               + (SELECT count(*) FROM test_passengers o WHERE o.ticket = p.ticket) AS n_pooled
    FROM folded p
)
SELECT fold, count(*) AS n_rows, count(*) FILTER (n_others = 0) AS n_unseen,
       count(*) FILTER (n_local <> n_pooled) AS n_changed,
       count(*) FILTER (n_local = 1 AND n_pooled > 1) AS n_group_flips,
       max(n_pooled - n_local) AS max_gap,
       avg(abs(fare / n_local - fare / n_pooled)) AS mean_fare_gap
FROM (SELECT *, greatest(n_others, 1) AS n_local FROM counted)
GROUP BY fold
