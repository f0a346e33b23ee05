WITH ranked AS (
    SELECT *, importance / nullif(sum(importance) OVER (PARTITION BY run_id, workflow, step), 0) AS share,
        (row_number() OVER (
            PARTITION BY run_id, workflow, step ORDER BY round(importance, 6) DESC, feature <> 'random_variable',
            feature
        ))::INT AS rank
    FROM (SELECT run_id, workflow, step, feature, count(*) AS variable_count, sum(weight) AS importance
        FROM logged_entries GROUP BY ALL)
)
SELECT *, coalesce(rank > min(rank) FILTER (feature = 'random_variable') OVER (PARTITION BY run_id, workflow, step),
    false)
    AS candidate
FROM ranked
