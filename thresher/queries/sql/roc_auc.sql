-- By the rank-sum identity of Mann and Whitney.
SELECT trial_id, step, split, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
    (sum(churn * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER model + count(*) OVER model) / 2 AS midrank
    FROM counted_scores WINDOW model AS (PARTITION BY trial_id, step, split ORDER BY score)
)
GROUP BY trial_id, step, split
