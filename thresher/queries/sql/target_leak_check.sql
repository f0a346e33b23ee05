WITH kinds AS (
    SELECT name, column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS numerical FROM train_columns WHERE name <> 'churn'
), counts AS (
    SELECT name, numerical,
        CASE WHEN numerical AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) + 0 END AS value,
        CASE WHEN NOT numerical THEN text END AS level, count(*) AS n, sum(source.churn) AS p
    FROM stored_cells JOIN kinds ON feature = name WHERE split = 'train' AND source.churn IN (0, 1) GROUP BY ALL
), sides AS (
    SELECT name, sum(n) OVER whole AS all_n, sum(p) OVER whole AS all_p,
        CASE WHEN numerical THEN sum(n) OVER lower ELSE n END AS left_n, all_n - left_n AS right_n,
        CASE WHEN numerical THEN sum(p) OVER lower ELSE p END AS left_p, all_p - left_p AS right_p
    FROM counts WINDOW whole AS (PARTITION BY name), lower AS (PARTITION BY name ORDER BY value NULLS FIRST)
)
SELECT name AS column_name,
    1 - min(left_p * (1 - left_p / left_n) + right_p * (1 - right_p / greatest(right_n, 1)))
        / nullif(any_value(all_p * (1 - all_p / all_n)), 0) AS explained,
    coalesce(explained > 0.5, false) AS leaks
FROM sides GROUP BY name
