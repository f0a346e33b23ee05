SELECT coalesce(learner.ntrees, 420) AS ntrees, coalesce(learner.max_depth, 4) AS max_depth,
    CASE WHEN isfinite(learner.learn_rate) THEN learner.learn_rate ELSE 0.05 END AS learn_rate,
    count(DISTINCT run_id) AS runs, count(*) AS models, avg(auc_valid) AS mean_auc_valid,
    avg(auc_train - auc_valid) AS mean_gap, max(auc_train - auc_valid) AS max_gap,
    count(*) FILTER (auc_train >= auc_limit AND auc_valid < auc_limit) AS false_passes
FROM logged JOIN limited_runs USING (run_id)
WHERE workflow = 'elimination' AND auc_train IS NOT NULL AND auc_valid IS NOT NULL GROUP BY ALL
