-- Every value in the exported and in the stored purchases, spelt so that equal values are equal.
SELECT
    side,
    documents.id,
    node.fullkey AS path,
    CASE
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(TRY_CAST(node.atom ->> '$' AS DECIMAL(38, 12)) AS VARCHAR)
        ELSE concat(node.type, ':', node.atom ->> '$') END AS value
FROM (
    SELECT 'source' AS side, id, CAST(doc AS JSON) AS body FROM latest_purchases
    UNION ALL
    SELECT 'target', id, TRY_CAST(doc AS JSON) FROM doc_target
) AS documents, json_tree(body) AS node
