SELECT
    date_trunc('hour', read_at) AS hour_start,
    count(*) AS rows_read,
    count(*) - count(_id) AS rows_skipped,
    count(_id) AS rows_written,
    IF(hour_start IS NULL, NULL, rows_written / 3600) AS rows_per_sec,
    max(feed_seq) AS last_seq
FROM (SELECT DISTINCT * FROM txn_feed)
GROUP BY hour_start
