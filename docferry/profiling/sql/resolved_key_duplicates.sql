WITH declared AS (
    SELECT 'sessions' AS coll_name, 'customerId' AS name, 1 AS key_seq, 'setting' AS origin
    UNION ALL
    SELECT coll_name, source_field, key_seq, 'metadata'
    FROM field_mappings
    WHERE key_seq IS NOT NULL AND coll_name != 'sessions'
), parts AS (
    SELECT coll_name, line_no, key_seq, origin, coalesce(name, '_id') AS field
    FROM parsed_lines LEFT JOIN declared USING (coll_name)
    WHERE body IS NOT NULL
), texts AS (
    SELECT *, CASE
        WHEN json_keys(value) = ['$oid'] AND json_type(value, '/$oid') = 'VARCHAR'
        THEN value ->> '/$oid' ELSE value ->> '$' END AS text
    FROM parts LEFT JOIN top_members USING (coll_name, line_no, field)
), keyed AS (
    SELECT
        coll_name,
        line_no,
        coalesce(origin, 'default') AS key_source,
        string_agg(field || '=' || coalesce(text, 'NULL'), '|' ORDER BY key_seq, field) AS key_text
    FROM texts
    GROUP BY ALL
)
SELECT coll_name, key_text, key_source, count(*) AS docs, min(line_no) AS first_line
FROM keyed
GROUP BY coll_name, key_text, key_source
HAVING docs > 1
