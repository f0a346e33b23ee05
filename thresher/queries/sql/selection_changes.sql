SELECT run_id, project_name, previous_run_id,
    [name FOR name IN kept_features IF NOT list_contains(previous, name)] AS gained,
    [name FOR name IN previous IF NOT list_contains(kept_features, name)] AS lost,
    coalesce((len(previous) - len(lost)) / nullif(len(previous) + len(gained), 0), 1) AS overlap
FROM (
    SELECT *, lag(run_id) OVER project AS previous_run_id, lag(kept_features) OVER project AS previous
    FROM selections WINDOW project AS (PARTITION BY project_name ORDER BY started_at, run_id)
)
WHERE previous_run_id IS NOT NULL
