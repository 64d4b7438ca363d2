SELECT * FROM txn_target
UNION ALL
SELECT id, customer_id, order_total, status, created_at, 'RELOAD'
FROM mapped_docs
WHERE bucket NOT IN (SELECT bucket FROM mapped_docs SEMI JOIN txn_target USING (id))
