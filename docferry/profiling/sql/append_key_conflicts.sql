SELECT
    _id AS id,
    count(*) AS feed_rows,
    count(DISTINCT row(customerid, ordertotal, status, createdat)) AS versions,
    min(feed_seq) AS first_seq,
    max(feed_seq) AS last_seq,
    bool_or(is_stored) AS in_target
FROM (SELECT *, _id IN (SELECT id FROM txn_target) AS is_stored FROM txn_feed)
WHERE _id IS NOT NULL
GROUP BY _id
HAVING feed_rows > 1 OR in_target
