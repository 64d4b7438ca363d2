SELECT id, doc FROM doc_target ANTI JOIN latest_purchases USING (id)
UNION ALL
SELECT id, doc FROM latest_purchases
