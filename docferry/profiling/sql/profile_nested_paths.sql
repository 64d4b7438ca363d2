WITH RECURSIVE nodes AS (
    SELECT coll_name, line_no, field AS path, value FROM top_members
    UNION ALL
    SELECT
        coll_name,
        line_no,
        nodes.path || IF(json_type(nodes.value) = 'ARRAY', '[]', '.' || child.key),
        child.value
    FROM nodes, json_each(nodes.value) AS child
    WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
)
SELECT
    coll_name,
    path,
    CASE
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END AS kind,
    count(*) AS value_count,
    count(DISTINCT line_no) AS docs
FROM nodes
GROUP BY ALL
