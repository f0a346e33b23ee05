SELECT run.run_id, last_step, CASE
    WHEN last.probe_rank IS NULL THEN 'no_probe'
    WHEN (last.auc_train >= limited_runs.auc_limit) IS NOT TRUE THEN 'below_limit'
    WHEN last.probe_rank = len(last.variables) THEN 'no_candidates'
    ELSE 'unfinished' END AS stop_reason,
    selected_step, chosen.auc_valid, kept_features
FROM selections AS run JOIN limited_runs USING (run_id)
JOIN logged AS last ON (last.run_id, last.workflow, last.step) = (run.run_id, 'elimination', last_step)
JOIN logged AS chosen ON (chosen.run_id, chosen.workflow, chosen.step) = (run.run_id, 'elimination', selected_step)
