SELECT run_id, step, 'any_level' AS policy, feature, count(*) AS weak_variables FROM weak_entries GROUP BY ALL
UNION ALL
SELECT run_id, step, 'skip_levels', feature, count(*) FROM weak_entries WHERE level IS NULL GROUP BY ALL
