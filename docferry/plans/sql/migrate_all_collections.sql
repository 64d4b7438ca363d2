WITH fields AS (
    SELECT DISTINCT coll_name, field AS source_field
    FROM top_members SEMI JOIN field_mappings USING (coll_name)
), rejected AS (
    SELECT coll_name FROM field_mappings ANTI JOIN fields USING (coll_name, source_field)
    UNION
    SELECT coll_name
    FROM fields LEFT JOIN field_mappings USING (coll_name, source_field)
    GROUP BY coll_name, lower(coalesce(target_column, source_field))
    HAVING count(*) > 1
)
SELECT
    coll_name,
    IF(coll_name IN (SELECT coll_name FROM field_mappings), 'FLAT', 'DOCUMENT') AS mapping_mode,
    'LOADED' AS outcome,
    count(*) AS rows_read,
    count(*) - count(id) AS rows_skipped,
    count(DISTINCT id) AS rows_stored
FROM parsed_lines ANTI JOIN rejected USING (coll_name)
GROUP BY coll_name
UNION ALL
SELECT coll_name, 'FLAT', 'REJECTED', 0, 0, 0 FROM rejected
