WITH fields AS (
    SELECT
        id,
        trim(regexp_extract(path, '^\$\.("[^"]*"|[^.\[]*)', 1), '"') AS field,
        list(path || '=' || value ORDER BY path) FILTER (side = 'source') AS source,
        list(path || '=' || value ORDER BY path) FILTER (side = 'target') AS target,
        bool_and(value = 'NULL:') FILTER (side = 'source') AS was_null
    FROM purchase_values
    WHERE path != '$' AND id IN (
        SELECT id FROM purchase_values WHERE path = '$' AND value = 'OBJECT:'
        GROUP BY id HAVING count(*) = 2
    )
    GROUP BY id, field
)
SELECT
    field,
    count(*) FILTER (source = target) AS equal_docs,
    count(*) FILTER (source != target) AS altered_docs,
    count(*) FILTER (target IS NULL AND was_null) AS null_dropped,
    count(*) FILTER (target IS NULL AND NOT was_null) AS lost_docs,
    count(*) FILTER (source IS NULL) AS gained_docs
FROM fields
GROUP BY field
