SELECT run_id, count(*) OVER run AS models, step AS last_step, auc_train,
    (SELECT count(DISTINCT feature) FROM weak_entries AS weak
        WHERE (weak.run_id, weak.step) = (logged.run_id, logged.step))::INT
        AS candidates,
    CASE WHEN probe_rank IS NULL THEN 'no_probe'
        WHEN (auc_train >= coalesce(auc_limit, 0.85)) IS NOT TRUE THEN 'below_limit'
        WHEN probe_rank = len(variables) THEN 'no_candidates'
        ELSE 'unfinished' END AS state
FROM logged LEFT JOIN limited_runs USING (run_id) WHERE workflow = 'elimination'
WINDOW run AS (PARTITION BY run_id) QUALIFY step = max(step) OVER run
