SELECT run_id, step, rank, probe_rank, variable, feature, level, importance FROM weak_entries
