WITH pairs AS (
    SELECT
        source.id,
        feed_seq,
        target.id IS NULL AS is_new,
        concat_ws(',',
            IF(source.customer_id IS DISTINCT FROM target.customer_id, 'customer_id', NULL),
            IF(source.order_total IS DISTINCT FROM target.order_total, 'order_total', NULL),
            IF(source.status IS DISTINCT FROM target.status, 'status', NULL),
            IF(source.created_at IS DISTINCT FROM target.created_at, 'created_at', NULL)
        ) AS names
    FROM mapped_feed AS source LEFT JOIN txn_target AS target ON source.id = target.id
    WHERE from_last = 1
)
SELECT
    id,
    feed_seq,
    CASE WHEN is_new THEN 'insert' WHEN names = '' THEN 'unchanged' ELSE 'update' END AS effect,
    IF(effect = 'update', names, NULL) AS changed_columns
FROM pairs
