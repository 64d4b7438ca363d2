-- Each top-level member of each document, with its JSON kind.
SELECT
    coll_name,
    line_no,
    dumped_at,
    member.key AS field,
    member.value AS value,
    member.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(member.value AS BIGINT) IS NOT NULL AS whole,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
FROM parsed_lines, json_each(body) AS member
