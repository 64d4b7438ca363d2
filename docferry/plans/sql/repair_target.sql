SELECT source.* EXCLUDE (bucket), IF(target.id IS NULL, 'REPAIR', created_by) AS created_by
FROM mapped_docs AS source
LEFT JOIN txn_target AS target
    ON source.id = target.id
    AND source.customer_id IS NOT DISTINCT FROM target.customer_id
    AND source.order_total IS NOT DISTINCT FROM target.order_total
    AND source.status IS NOT DISTINCT FROM target.status
    AND source.created_at IS NOT DISTINCT FROM target.created_at
