WITH steps AS (
    SELECT * FROM logged JOIN run_settings USING (run_id) WHERE workflow IN ('baseline', 'forward', 'elimination')
), used AS (
    SELECT run_id, workflow, step, unnest(list_intersect(enabled_features, table_columns)) AS name
    FROM steps WHERE workflow <> 'forward'
    EXCEPT
    SELECT run_id, workflow, steps.step, feature FROM steps JOIN weak_entries AS weak USING (run_id, workflow)
    WHERE weak.step < steps.step
    UNION
    SELECT run_id, workflow, step, 'random_variable' FROM steps WHERE workflow = 'elimination'
    UNION
    SELECT run_id, workflow, steps.step, earlier.new_var_used FROM steps JOIN logged AS earlier USING (run_id, workflow)
    WHERE workflow = 'forward' AND earlier.step <= steps.step
)
SELECT run_id, workflow, step, coalesce(names, []) AS vars_used, len(vars_used)::INT AS number_vars_used,
    len([name FOR name IN list_distinct(coalesce(table_columns, [])) IF NOT list_contains(vars_used, name)])::INT
        AS number_vars_removed
FROM steps LEFT JOIN (
    SELECT run_id, workflow, step, list(name ORDER BY name) AS names FROM used WHERE name IS NOT NULL GROUP BY ALL
) USING (run_id, workflow, step)
