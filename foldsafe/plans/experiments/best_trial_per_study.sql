WITH trials AS (
    SELECT study_id, trial_no, avg(valid_accuracy) AS accuracy
    FROM (SELECT DISTINCT * FROM trial_steps)
    WHERE step_no BETWEEN 0 AND 14 AND train_accuracy - valid_accuracy <= 0.05
    GROUP BY ALL
    HAVING count(*) = 15
), best AS (
    SELECT *, count(*) OVER (PARTITION BY study_id) AS n_eligible
    FROM trials JOIN (SELECT DISTINCT * FROM trial_steps WHERE step_no = 0) USING (study_id, trial_no)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY round(accuracy, 12) DESC, trial_no) = 1
)
SELECT study_id, n_trials, coalesce(n_eligible, 0) AS n_eligible, trial_no AS best_trial_no,
       accuracy AS best_accuracy, model_name, params.max_depth, params.n_trees, params.learning_rate
FROM (SELECT study_id, count(DISTINCT trial_no) AS n_trials FROM trial_steps GROUP BY ALL)
LEFT JOIN best USING (study_id)
