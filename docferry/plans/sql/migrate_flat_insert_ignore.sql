SELECT * FROM txn_target
UNION ALL
SELECT id, customer_id, order_total, status, created_at, 'RELOAD'
FROM mapped_feed ANTI JOIN txn_target USING (id)
WHERE from_first = 1
