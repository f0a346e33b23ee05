WITH steps AS (
    SELECT *, max(auc_valid) OVER (PARTITION BY run_id) AS best FROM logged WHERE workflow = 'forward'
), knees AS (
    SELECT run_id, min(step) FILTER (auc_valid = best) AS best_step, best AS best_auc_valid,
        min(step) AS knee_step, arg_min(auc_valid, step) AS knee_auc_valid
    FROM steps WHERE round(best - auc_valid, 9) <= 0.005 GROUP BY ALL
)
SELECT *, coalesce((
    SELECT list(new_var_used ORDER BY step) FROM steps
    WHERE run_id = knees.run_id AND step <= knee_step AND new_var_used IS NOT NULL
), []) AS knee_features
FROM knees
