SELECT trial_id, step, split, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
    max(scored_at) AS last_scored_at,
    (sum(churn * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS binned_auc
FROM (
    SELECT *, (rank() OVER model + count(*) OVER model) / 2 AS midrank FROM counted_scores
    WINDOW model AS (PARTITION BY trial_id, step, split ORDER BY greatest(least(floor(score * 1024), 1023), 0))
)
GROUP BY trial_id, step, split
