SELECT
    _id AS id,
    status,
    'BULK_LOADER' AS created_by,
    '2025-07-15' AS migration_date,
    1752537600000 AS migration_run_id,
    7::BIGINT AS data_version,
    1.1::DOUBLE AS weight,
    true AS is_migrated,
    '0042' AS batch_code,
    'a,b' AS tags,
    '99999999999999999999' AS big_number,
    TIMESTAMPTZ '2025-07-15 00:00:00+00' AS migration_ts
FROM txn_docs
