SELECT
    CAST('0x' || left(md5(_id), 1) AS INTEGER) AS bucket,
    (row_number() OVER (PARTITION BY bucket ORDER BY min(feed_seq)))::INTEGER AS sample_no,
    'id=' || _id AS key_text,
    min(feed_seq) AS first_seq,
    count(*) AS times_seen,
    sample_no <= 10 AS shown
FROM txn_feed
WHERE _id IS NOT NULL
GROUP BY _id
QUALIFY sample_no <= 100
