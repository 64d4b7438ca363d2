SELECT
    coll_name,
    id,
    string_agg(DISTINCT shape, ',' ORDER BY shape) AS shapes,
    count(*) AS line_count,
    min(line_no) AS first_line,
    max(line_no) AS last_line
FROM (
    SELECT
        *,
        CASE
            WHEN json_type(raw_id) = 'VARCHAR' THEN 'string'
            WHEN json_type(raw_id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN id = (raw_id ->> '/$oid') THEN 'oid' ELSE 'other' END AS shape
    FROM parsed_lines
    WHERE id IS NOT NULL
)
GROUP BY coll_name, id
HAVING count(DISTINCT shape) > 1
