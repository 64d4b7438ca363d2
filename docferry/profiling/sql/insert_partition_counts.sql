SELECT
    bucket::INTEGER AS bucket,
    count(_id) AS processed,
    count(DISTINCT _id) FILTER (id IS NULL) AS inserted,
    processed - inserted AS duplicates,
    concat(
        'Partition ', buckets.bucket, ' completed (INSERT mode): ', processed, ' rows processed, ',
        inserted, ' rows inserted, ', duplicates, ' duplicates skipped'
    ) AS report_line
FROM range(16) AS buckets(bucket)
LEFT JOIN txn_feed ON bucket = CAST('0x' || left(md5(_id), 1) AS INTEGER)
LEFT JOIN txn_target ON id = _id
GROUP BY buckets.bucket
