SELECT 'subscriber_id' AS key_column, (SELECT count(DISTINCT subscriber_id) FROM churn_train) AS train_keys,
    count(DISTINCT key) AS valid_keys, count(DISTINCT key) FILTER (seen) AS shared_keys,
    count(key) AS valid_rows, count(key) FILTER (seen) AS valid_rows_seen
FROM (SELECT subscriber_id AS key, subscriber_id IN (SELECT subscriber_id FROM churn_train) AS seen FROM churn_valid)
UNION ALL
SELECT 'account_id', (SELECT count(DISTINCT account_id) FROM churn_train),
    count(DISTINCT key), count(DISTINCT key) FILTER (seen), count(key), count(key) FILTER (seen)
FROM (SELECT account_id AS key, account_id IN (SELECT account_id FROM churn_train) AS seen FROM churn_valid)
