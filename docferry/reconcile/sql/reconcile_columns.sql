WITH names AS (
    SELECT unnest(['customer_id', 'order_total', 'status', 'created_at']) AS column_name
), pairs AS (
    SELECT
        id,
        unnest(['customer_id', 'order_total', 'status', 'created_at']) AS column_name,
        unnest([s.customer_id::TEXT, s.order_total::TEXT, s.status, s.created_at::TEXT]) AS source,
        unnest([t.customer_id::TEXT, t.order_total::TEXT, t.status, t.created_at::TEXT]) AS target
    FROM mapped_docs AS s JOIN txn_target AS t USING (id)
)
SELECT
    column_name,
    count(id) FILTER (source IS NOT DISTINCT FROM target) AS equal_rows,
    count(source) FILTER (target IS NULL) AS lost_rows,
    count(target) FILTER (source IS NULL) AS gained_rows,
    count(*) FILTER (source != target) AS altered_rows,
    min(id) FILTER (source IS DISTINCT FROM target) AS example_id
FROM names LEFT JOIN pairs USING (column_name)
GROUP BY ALL
