SELECT subscriber_id, account_id, snapshot_date, extracted_at, churn FROM churn_train
WHERE ('0x' || md5('1234:' || subscriber_id)[:8])::BIGINT < 0.1 * 4294967296
