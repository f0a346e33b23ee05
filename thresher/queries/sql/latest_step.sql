SELECT run_id, workflow, step, count(*) OVER run AS models, logged_at, auc_train, auc_valid, variables
FROM logged WINDOW run AS (PARTITION BY run_id, workflow) QUALIFY step = max(step) OVER run
