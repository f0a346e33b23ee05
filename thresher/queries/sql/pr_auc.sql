SELECT trial_id, step, split, positives, positives / (positives + negatives) AS base_rate,
    sum(p * (tp / (tp + fp) + previous) / 2) / nullif(positives, 0) AS prauc
FROM (
    SELECT *, lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER (PARTITION BY trial_id, step, split ORDER BY score DESC)
        AS previous
    FROM score_steps
)
GROUP BY trial_id, step, split, positives, negatives
