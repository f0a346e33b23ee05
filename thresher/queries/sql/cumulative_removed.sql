WITH steps AS (
    SELECT run_id, step, table_columns, coalesce(enabled_features, []) AS offered
    FROM logged JOIN run_settings USING (run_id) WHERE workflow = 'elimination'
), removed AS (
    SELECT run_id, step, unnest([name FOR name IN table_columns IF NOT list_contains(offered, name)]) AS name FROM steps
    UNION
    SELECT run_id, steps.step, feature FROM steps JOIN weak_entries AS weak USING (run_id) WHERE weak.step < steps.step
)
SELECT run_id, step, coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS vars_removed,
    count(name)::INT AS number_vars_removed
FROM steps LEFT JOIN removed USING (run_id, step) GROUP BY run_id, step
