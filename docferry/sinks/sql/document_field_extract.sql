SELECT
    id,
    body IS NOT NULL AS is_object,
    IF(json_type(body, '$.status') = 'VARCHAR', body ->> '$.status', NULL) AS status,
    IF(json_type(body, '$.shipping.city') = 'VARCHAR', body ->> '$.shipping.city', NULL) AS city,
    CASE (body -> '$.shipping.express')::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS express,
    IF(json_type(body, '$.items') = 'ARRAY', json_array_length(body, '$.items'), NULL)::INTEGER
        AS item_count,
    CASE WHEN item_count IS NOT NULL THEN coalesce(list_sum([
        qty::BIGINT FOR qty IN json_extract(body, '$.items[*].qty')
        IF json_type(qty) IN ('BIGINT', 'UBIGINT')
    ]), 0)::BIGINT END AS total_qty,
    json_exists(body, '$.customerId') AS has_customer_key
FROM (
    SELECT id, CASE WHEN json_type(TRY_CAST(doc AS JSON)) = 'OBJECT' THEN doc::JSON END AS body
    FROM doc_target
)
