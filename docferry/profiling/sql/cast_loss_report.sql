SELECT field, outcome, count(*) AS row_count, min(_id) AS example_id
FROM (
    SELECT
        _id,
        unnest(['ordertotal', 'createdat', 'note']) AS field,
        unnest([
            CASE
                WHEN ordertotal IS NULL THEN 'null'
                WHEN order_total = TRY_CAST(ordertotal AS DECIMAL(38, 20)) THEN 'kept'
                WHEN order_total IS NOT NULL THEN 'rounded'
                WHEN regexp_full_match(ordertotal, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN 'overflow' ELSE 'unreadable' END,
            CASE WHEN createdat IS NULL THEN 'null' WHEN created_at IS NULL THEN 'unreadable'
                ELSE 'kept' END,
            CASE WHEN note IS NULL THEN 'null' WHEN contains(note, chr(0)) THEN 'nul_removed'
                ELSE 'kept' END
        ]) AS outcome
    FROM txn_docs JOIN mapped_docs ON id = _id
)
GROUP BY ALL
