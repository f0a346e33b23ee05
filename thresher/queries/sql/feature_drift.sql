WITH deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE split = 'train' AND value IS NOT NULL
        GROUP BY ALL)
), counts AS (
    SELECT feature,
        CASE WHEN NOT numerical THEN text
            WHEN value IS NOT NULL THEN len([edge FOR edge IN coalesce(edges, []) IF edge < value])::VARCHAR END AS bin,
        count(*) FILTER (split = 'train') + 0.5::DOUBLE AS in_train,
        count(*) FILTER (split = 'valid') + 0.5::DOUBLE AS in_valid
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY ALL
)
SELECT feature, count(*) AS bins, sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT feature, in_train / sum(in_train) OVER (PARTITION BY feature) AS p,
        in_valid / sum(in_valid) OVER (PARTITION BY feature) AS q
    FROM counts
)
GROUP BY feature
