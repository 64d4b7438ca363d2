WITH sizes AS (
    SELECT
        bucket::INTEGER AS bucket,
        'node-' || (bucket % 3 + 1) || '.db.example' AS host,
        count(_id) AS row_count,
        sum(strlen(concat(_id, ordertotal, status, createdat, note)))::BIGINT AS text_bytes
    FROM range(16) AS buckets(bucket)
    LEFT JOIN txn_docs ON bucket = CAST('0x' || left(md5(_id), 1) AS INTEGER)
    GROUP BY buckets.bucket
)
SELECT
    *,
    (sum(row_count) OVER (PARTITION BY host))::BIGINT AS host_rows,
    coalesce(host_rows / nullif(sum(row_count) OVER (), 0), 0) AS host_share
FROM sizes
