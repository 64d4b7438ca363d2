SELECT * FROM txn_target ANTI JOIN mapped_feed USING (id)
UNION ALL
SELECT id, customer_id, order_total, status, created_at, 'RELOAD'
FROM mapped_feed
WHERE from_last = 1
