WITH copies AS (
    SELECT md5(id) AS digest, max(in_source) AS in_source, max(NOT in_source) AS in_target
    FROM (
        SELECT *, true AS in_source FROM mapped_docs
        UNION ALL BY NAME
        SELECT *, false AS in_source FROM txn_target
    )
    GROUP BY id, customer_id, order_total, status, created_at
), dirty AS (
    SELECT
        prefix,
        count(*) FILTER (in_source) AS source_rows,
        count(*) FILTER (in_target) AS target_rows
    FROM (SELECT *, left(digest, unnest(range(1, 33))) AS prefix FROM copies)
    GROUP BY prefix
    HAVING bool_or(in_source != in_target)
)
SELECT *
FROM dirty
WHERE greatest(source_rows, target_rows) <= 100 AND (length(prefix) = 1 OR left(prefix, -1) IN (
    SELECT prefix FROM dirty WHERE greatest(source_rows, target_rows) > 100
))
