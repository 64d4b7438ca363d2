WITH fields AS (
    SELECT
        line_no,
        body,
        id,
        body ->> '$.customerId' AS customer_text,
        body ->> '$.orderTotal' AS total_text,
        body -> '$.createdAt' AS time_value,
        IF(json_keys(time_value) = ['$date'], time_value -> '/$date', time_value) AS bare_time
    FROM parsed_lines
    WHERE coll_name = 'purchases'
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(customer_text, '\s*[+-]?\d+\s*')
        THEN TRY_CAST(customer_text AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(total_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN TRY_CAST(total_text AS DECIMAL(18, 2)) END AS order_total,
        CASE WHEN regexp_full_match(bare_time ->> '$',
            '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)?)?\s*')
        THEN TRY_CAST(bare_time ->> '$' AS TIMESTAMPTZ) END AS written_time,
        CASE WHEN json_type(bare_time) IN ('BIGINT', 'UBIGINT')
        THEN timezone('UTC', epoch_ms(CAST(bare_time AS BIGINT)))
        ELSE written_time END AS created_at
    FROM fields
), screened AS (
    SELECT
        *,
        CASE
            WHEN body IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'null_key'
            WHEN customer_text IS NOT NULL AND customer_id IS NULL THEN 'bad_customer'
            WHEN total_text IS NOT NULL AND order_total IS NULL THEN 'bad_total'
            WHEN json_type(time_value) != 'NULL' AND created_at IS NULL THEN 'bad_time'
        END AS skip_reason
    FROM typed
)
SELECT line_no, id, customer_id, order_total, created_at, skip_reason
FROM screened
WHERE skip_reason IS NULL
UNION ALL BY NAME
SELECT line_no, skip_reason FROM screened WHERE skip_reason IS NOT NULL
