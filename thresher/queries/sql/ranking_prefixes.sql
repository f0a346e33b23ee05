SELECT ranking_id, (row_number() OVER so_far)::INT AS step, resolved AS new_var_used,
    list(resolved) OVER so_far AS vars_used,
    step AS number_vars_used, (SELECT count(*) FROM train_columns)::INT - step AS number_vars_removed
FROM (SELECT ranking_id, resolved, min(line_no) AS line_no FROM resolved_names WHERE resolved IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY ranking_id ORDER BY line_no)
