WITH shares AS (
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p, churn
    FROM binned_cells GROUP BY feature, bin, churn
), terms AS (
    SELECT feature, bin, p * ln(p
        / (sum(p) OVER (PARTITION BY feature, bin) * sum(p) OVER (PARTITION BY feature, churn))) AS term
    FROM shares
)
SELECT feature, count(DISTINCT [bin]) FILTER (term IS NOT NULL) AS bins, CASE WHEN bins > 1
    THEN sum(term) ELSE 0 END AS information,
    (row_number() OVER (ORDER BY round(information, 9) DESC, feature))::INT AS rank
FROM enabled LEFT JOIN terms USING (feature) GROUP BY feature
