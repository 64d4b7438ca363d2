-- The transactions and their feed in the columns of the flat target. The time zone must be UTC.
SELECT
    _id AS id,
    customerid AS customer_id,
    CASE WHEN regexp_full_match(ordertotal, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN TRY_CAST(ordertotal AS DECIMAL(18, 2)) END AS order_total,
    status,
    CASE WHEN regexp_full_match(createdat,
            '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)?)?\s*')
        THEN TRY_CAST(regexp_extract(createdat, '\S.*\S') AS TIMESTAMPTZ) END AS created_at,
    CAST('0x' || left(md5(_id), 1) AS INTEGER) AS bucket,
    feed_seq
FROM (SELECT * FROM txn_docs UNION ALL BY NAME SELECT * FROM txn_feed)
