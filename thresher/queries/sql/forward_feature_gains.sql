WITH gains AS (
    SELECT own.new_var_used AS feature, own.step,
        own.auc_valid - CASE WHEN own.step = 1 THEN 0.5 ELSE earlier.auc_valid END AS gain
    FROM logged AS own LEFT JOIN logged AS earlier
        ON (earlier.run_id, earlier.workflow, earlier.step) = (own.run_id, own.workflow, own.step - 1)
    WHERE own.workflow = 'forward'
)
SELECT feature, count(*) AS additions, count(*) FILTER (gain > 0) AS improvements,
    avg(gain) AS mean_gain, max(gain) AS max_gain, avg(step) AS mean_step
FROM gains WHERE feature IS NOT NULL AND gain IS NOT NULL GROUP BY feature
