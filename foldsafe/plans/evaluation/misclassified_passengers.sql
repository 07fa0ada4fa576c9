SELECT t.*, boost_a AS probability, (boost_a >= 0.5)::INT AS prediction
FROM train_passengers t JOIN oof_scores USING (passenger_id)
WHERE isfinite(boost_a) AND boost_a BETWEEN 0 AND 1 AND prediction <> survived
