WITH pairs AS (
    SELECT
        coalesce(source.id, target.id) AS id,
        CASE WHEN target.id IS NULL THEN 'missing' WHEN source.id IS NULL THEN 'extra'
            ELSE 'changed' END AS outcome,
        concat_ws(',',
            IF(source.customer_id IS DISTINCT FROM target.customer_id, 'customer_id', NULL),
            IF(source.order_total IS DISTINCT FROM target.order_total, 'order_total', NULL),
            IF(source.status IS DISTINCT FROM target.status, 'status', NULL),
            IF(source.created_at IS DISTINCT FROM target.created_at, 'created_at', NULL)
        ) AS names
    FROM mapped_docs AS source FULL JOIN txn_target AS target ON source.id = target.id
)
SELECT id, outcome, IF(outcome = 'changed', names, NULL) AS changed_columns
FROM pairs
WHERE outcome != 'changed' OR names != ''
