WITH shares AS (
    SELECT project_name, run_id, step, feature, weight / sum(weight) OVER model AS share
    FROM logged_entries JOIN run_settings USING (run_id) WHERE workflow = 'baseline'
    WINDOW model AS (PARTITION BY run_id, step) QUALIFY sum(weight) OVER model > 0
), means AS (
    SELECT project_name, feature, count(DISTINCT (run_id, step)) AS models_listing,
    sum(share) / any_value(models) AS mean_share
    FROM shares JOIN (SELECT project_name, count(DISTINCT (run_id, step)) AS models FROM shares GROUP BY ALL)
    USING (project_name)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY project_name ORDER BY round(mean_share, 9) DESC, feature))::INT AS rank
    FROM means
