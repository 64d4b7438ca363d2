SELECT
    bucket,
    (row_no + 299) // 300 AS batch_no,
    count(*) AS row_count,
    min(_id) AS first_id,
    max(_id) AS last_id,
    max(row_no) AS rows_so_far,
    max(row_no) FILTER (row_no % 10000 = 0) AS progress_mark
FROM (
    SELECT
        _id,
        CAST('0x' || left(md5(_id), 1) AS INTEGER) AS bucket,
        row_number() OVER (PARTITION BY bucket ORDER BY _id) AS row_no
    FROM txn_docs
)
GROUP BY bucket, batch_no
