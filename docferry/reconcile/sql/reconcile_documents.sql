SELECT
    id,
    CASE
        WHEN target.doc IS NULL THEN 'missing'
        WHEN source.doc IS NULL THEN 'extra'
        WHEN id IN (SELECT id FROM purchase_values GROUP BY id, path, value HAVING count(*) = 1)
        THEN 'changed' ELSE 'match' END AS outcome,
    line_no
FROM latest_purchases AS source FULL JOIN doc_target AS target USING (id)
