WITH numbers AS (
    SELECT *, CASE WHEN ('0x' || md5('1234:' || subscriber_id)[:8])::BIGINT < 0.1 * 4294967296 THEN value END AS drawn
    FROM (
        SELECT subscriber_id, feature, value FROM cells WHERE split = 'train' AND numerical
        UNION ALL SELECT subscriber_id, 'churn', churn FROM churn_train
    )
)
SELECT feature, count(value) AS all_values, count(drawn) AS sample_values, avg(value) AS all_mean,
    avg(drawn) AS sample_mean,
    CASE WHEN min(value) < max(value)
    THEN (sample_mean - all_mean) * sqrt(sample_values) / stddev_pop(value) END AS z_score
FROM numbers GROUP BY feature
