SELECT trial_id, step, split, decile, count(*) AS row_count, sum(churn)::BIGINT AS churners,
    avg(churn) / nullif(any_value(positives / n), 0) AS lift,
    sum(sum(churn)) OVER (PARTITION BY trial_id, step, split ORDER BY decile) / nullif(any_value(positives), 0)
        AS captured
FROM (
    SELECT *, count(*) OVER model AS n, sum(churn) OVER model AS positives,
        (1 + 10 * (rank() OVER (model ORDER BY score DESC) - 1) // n)::INT AS decile
    FROM counted_scores WINDOW model AS (PARTITION BY trial_id, step, split)
)
GROUP BY trial_id, step, split, decile
