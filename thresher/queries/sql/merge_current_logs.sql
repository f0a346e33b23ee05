SELECT project_name, workflow, step, run_id, logged_at, auc_train, auc_valid
FROM logged JOIN run_settings USING (run_id)
QUALIFY rank() OVER (PARTITION BY project_name, workflow ORDER BY started_at DESC, run_id DESC) = 1
