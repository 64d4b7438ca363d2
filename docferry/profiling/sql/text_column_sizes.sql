WITH texts AS (
    SELECT
        unnest(['id', 'status', 'note', 'shipping', 'basket']) AS column_name,
        unnest([
            _id,
            status,
            replace(note, chr(0), ''),
            json_merge_patch('{}', to_json(shipping))::VARCHAR,
            to_json([json_merge_patch('{}', to_json(item)) FOR item IN basket])::VARCHAR
        ]) AS text
    FROM txn_docs
)
SELECT
    column_name,
    count(texts.column_name) FILTER (text IS NULL) AS null_rows,
    max(length(text))::INTEGER AS max_chars,
    max(strlen(text))::INTEGER AS max_bytes,
    count(*) FILTER (length(text) > 255) AS too_long_rows
FROM (SELECT unnest(['id', 'status', 'note', 'shipping', 'basket']) AS column_name)
LEFT JOIN texts USING (column_name)
GROUP BY column_name
