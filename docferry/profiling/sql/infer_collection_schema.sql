SELECT
    coll_name,
    field,
    docs,
    null_docs,
    CASE kinds
        WHEN ['number'] THEN IF(all_whole, 'bigint', 'double')
        WHEN ['boolean'] THEN 'boolean'
        WHEN ['object'] THEN 'struct'
        WHEN ['array'] THEN 'array'
        ELSE IF(docs = null_docs, 'null', 'string') END AS inferred_type,
    coalesce(len(kinds) > 1, false) AS mixed
FROM (
    SELECT
        coll_name,
        field,
        count(*) AS docs,
        count(*) FILTER (kind = 'null') AS null_docs,
        list(DISTINCT kind) FILTER (kind != 'null') AS kinds,
        bool_and(whole) FILTER (kind != 'null') AS all_whole
    FROM top_members
    GROUP BY ALL
)
