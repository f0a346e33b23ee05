WITH accounts AS (
    SELECT 'train' AS split, subscriber_id, max(account_id) AS account_id FROM churn_train GROUP BY ALL
    UNION ALL SELECT 'valid', subscriber_id, max(account_id) FROM churn_valid GROUP BY ALL
)
SELECT trial_id, step, split, account_id, count(*) FILTER (churn = 1) AS positives,
    count(*) FILTER (churn = 0) AS negatives,
    (sum(churn * midrank) - positives * (positives + 1) / 2) / (positives * negatives) AS auc
FROM (
    SELECT *, (rank() OVER account + count(*) OVER account) / 2 AS midrank
    FROM counted_scores JOIN accounts USING (split, subscriber_id) WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY trial_id, step, split, account_id ORDER BY score)
)
GROUP BY trial_id, step, split, account_id HAVING positives > 0 AND negatives > 0
