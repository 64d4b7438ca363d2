SELECT
    customer_id,
    date_trunc('month', timezone('UTC', created_at))::DATE AS month_start,
    count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS target_rows,
    coalesce(sum(order_total) FILTER (in_source), 0) AS source_total,
    coalesce(sum(order_total) FILTER (NOT in_source), 0) AS target_total,
    target_total - source_total AS difference
FROM (
    SELECT *, true AS in_source FROM mapped_docs
    UNION ALL BY NAME
    SELECT *, false AS in_source FROM txn_target
)
GROUP BY customer_id, month_start
HAVING source_rows != target_rows OR source_total != target_total
