SELECT run_id, workflow, step, auc_train, auc_valid, prauc_train, prauc_valid, '' AS deleted_col,
    nullif(new_var_used, '') AS new_var_used, variables,
    [CASE WHEN isfinite(entry.importance) THEN entry.importance END FOR entry IN entries] AS importances
FROM logged
