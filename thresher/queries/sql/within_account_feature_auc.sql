WITH per_account AS (
    SELECT feature, account_id, sum(churn) * sum(1 - churn) AS own_pairs,
        sum(churn * midrank) - sum(churn) * (sum(churn) + 1) / 2 AS wins
    FROM (
        SELECT *, (rank() OVER account + count(*) OVER account) / 2 AS midrank
        FROM labelled_cells WHERE value IS NOT NULL AND account_id IS NOT NULL
        WINDOW account AS (PARTITION BY feature, account_id ORDER BY value)
    )
    GROUP BY feature, account_id HAVING own_pairs > 0
)
SELECT feature, count(account_id) AS accounts, coalesce(sum(own_pairs), 0)::BIGINT AS pairs,
    sum(wins) / sum(own_pairs) AS pooled_auc, avg(wins / own_pairs) AS mean_auc
FROM enabled LEFT JOIN per_account USING (feature) WHERE numerical GROUP BY feature
