WITH aucs AS (
    SELECT feature, count(value) AS filled,
        (sum(churn * midrank) - sum(churn) * (sum(churn) + 1) / 2) / nullif(sum(churn) * sum(1 - churn), 0) AS auc
    FROM (
        SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS midrank
        FROM labelled_cells WHERE numerical WINDOW ordered AS (PARTITION BY feature ORDER BY value NULLS FIRST)
    )
    GROUP BY feature
)
SELECT feature, coalesce(filled, 0) AS filled, auc, greatest(auc, 1 - auc) AS strength,
    (row_number() OVER (ORDER BY round(strength, 9) DESC NULLS LAST, feature))::INT AS rank
FROM enabled LEFT JOIN aucs USING (feature) WHERE numerical
