SELECT * FROM (
    SELECT 'train' AS split, subscriber_id, account_id, extracted_at, total_billed, agent_note, churn FROM churn_train
    UNION ALL
    SELECT 'valid', subscriber_id, account_id, extracted_at, total_billed, agent_note, churn FROM churn_valid
)
WHERE ('0x' || md5('1234:' || subscriber_id)[:8])::BIGINT < 0.1 * 4294967296
