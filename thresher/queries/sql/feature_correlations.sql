SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS both_filled,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
        AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
        THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b USING (split, row_no, numerical)
WHERE split = 'train' AND numerical AND a.feature < b.feature GROUP BY ALL
