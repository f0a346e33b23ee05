SELECT run_id, step, feature, probe_rank,
    count(*) FILTER (rank < probe_rank) AS levels_above, count(*) FILTER (rank > probe_rank) AS levels_below,
    arg_min(variable, rank) AS best_variable, min(rank) AS best_rank, sum(weight) / nullif(any_value(total), 0) AS share
FROM (SELECT *, sum(weight) OVER (PARTITION BY run_id, step) AS total FROM logged_entries
    WHERE workflow = 'elimination')
GROUP BY ALL HAVING levels_above > 0 AND levels_below > 0
