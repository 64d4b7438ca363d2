SELECT id, customer_id, order_total FROM mapped_docs WHERE status = 'PAID'
