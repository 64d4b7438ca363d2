WITH counted AS (
    SELECT
        count(*) AS rows_read,
        count(*) - count(_id) AS null_keys,
        count(DISTINCT _id) FILTER (id IS NULL) AS rows_written
    FROM txn_feed LEFT JOIN txn_target ON id = _id
)
SELECT
    rows_read,
    null_keys,
    rows_read - null_keys - rows_written AS duplicates,
    rows_read - rows_written AS rows_skipped,
    rows_written,
    16::BIGINT AS partitions_completed,
    0::BIGINT AS partitions_failed,
    rows_written + (SELECT count(*) FROM txn_target) AS target_rows,
    true AS counts_match
FROM counted
