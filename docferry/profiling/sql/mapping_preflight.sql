WITH lineage AS (
    SELECT
        coll_name,
        source_field,
        declared.target_column IS NOT NULL AS mapped,
        coalesce(declared.target_column, source_field) AS target_column,
        target_type,
        coalesce(present.docs, 0) AS docs
    FROM field_mappings AS declared
    FULL JOIN (
        SELECT coll_name, field AS source_field, count(*) AS docs
        FROM top_members SEMI JOIN field_mappings USING (coll_name)
        GROUP BY ALL
    ) AS present USING (coll_name, source_field)
)
SELECT
    *,
    CASE
        WHEN docs = 0 THEN 'missing_source'
        WHEN count(*) FILTER (docs > 0) OVER (PARTITION BY coll_name, lower(target_column)) > 1
        THEN 'name_clash' END AS problem
FROM lineage
