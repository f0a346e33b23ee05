WITH counts AS (
    SELECT feature, numerical, value, CASE WHEN NOT numerical THEN text END AS level, count(*) AS n, sum(churn) AS p
    FROM labelled_cells GROUP BY ALL
    UNION ALL
    SELECT 'random_variable', true, ('0x' || md5('probe:' || subscriber_id)[:8])::BIGINT, NULL, count(*), sum(churn)
    FROM churn_train WHERE churn IN (0, 1) GROUP BY ALL
), sides AS (
    SELECT feature, sum(n) OVER whole AS all_n, sum(p) OVER whole AS all_p,
        CASE WHEN numerical THEN sum(n) OVER lower ELSE n END AS left_n, all_n - left_n AS right_n,
        CASE WHEN numerical THEN sum(p) OVER lower ELSE p END AS left_p, all_p - left_p AS right_p
    FROM counts WINDOW whole AS (PARTITION BY feature), lower AS (PARTITION BY feature ORDER BY value NULLS FIRST)
), gains AS (
    SELECT feature, coalesce(max(
        2 * (all_p * (1 - all_p / all_n) - left_p * (1 - left_p / left_n) - right_p * (1 - right_p / right_n)) / all_n
    ) FILTER (right_n > 0), 0) AS gain
    FROM (SELECT feature FROM enabled UNION SELECT 'random_variable') LEFT JOIN sides USING (feature) GROUP BY feature
)
SELECT *, round(gain, 12) > (SELECT round(gain, 12) FROM gains WHERE feature = 'random_variable') AS beats_probe
    FROM gains
