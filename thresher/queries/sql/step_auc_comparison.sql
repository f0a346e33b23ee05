WITH cases AS (
    SELECT trial_id, step, subscriber_id, churn, max(score) AS score,
    min(step) OVER (PARTITION BY trial_id) AS base_step
    FROM counted_scores WHERE split = 'valid' GROUP BY trial_id, step, subscriber_id, churn
), sides AS (
    SELECT trial_id, later.step, subscriber_id, churn, unnest([-1, 1]) AS side,
    unnest([base.score, later.score]) AS score
    FROM cases AS later JOIN cases AS base USING (trial_id, subscriber_id, churn)
    WHERE base.step = base.base_step AND later.step > base.step
), lower_shares AS (
    -- A case's midrank among all cases, less that within its class, counts the other class below it.
    SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER own_class - count(*) OVER own_class) / 2
        / nullif(count(*) OVER (PARTITION BY trial_id, step, side) - count(*)
            OVER (PARTITION BY trial_id, step, side, churn), 0)
        AS share
    FROM sides
    WINDOW everyone AS (PARTITION BY trial_id, step, side ORDER BY score),
        own_class AS (PARTITION BY trial_id, step, side, churn ORDER BY score)
), placements AS (
    SELECT trial_id, step, subscriber_id, churn,
        max(abs(1 - churn - share)) FILTER (side = -1) AS in_base,
        max(abs(1 - churn - share)) FILTER (side = 1) AS in_step
    FROM lower_shares GROUP BY ALL
)
SELECT trial_id, step, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
    avg(in_base) FILTER (churn = 1) AS base_auc, avg(in_step) FILTER (churn = 1) AS step_auc,
    sqrt(var_samp(in_step - in_base) FILTER (churn = 1) / positives
        + var_samp(in_step - in_base) FILTER (churn = 0) / negatives)
        AS std_error
FROM (SELECT DISTINCT trial_id, step FROM cases WHERE step > base_step) LEFT JOIN placements USING (trial_id, step)
GROUP BY trial_id, step
