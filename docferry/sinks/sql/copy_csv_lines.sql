SELECT
    _id,
    array_to_string(list_transform(texts, lambda text: CASE
        WHEN regexp_matches(text, '^$|^ | $|[,"]|[^ -~]')
        THEN '"' || replace(replace(text, chr(0), ''), '"', '""') || '"'
        ELSE coalesce(text, '') END
    ), ',') AS csv_line
FROM (
    SELECT _id, [
        _id::VARCHAR,
        accountid::VARCHAR,
        memo,
        amount::VARCHAR,
        settled::VARCHAR,
        regexp_replace(strftime(paidat, '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z'),
        valuedate::VARCHAR,
        to_base64(digest),
        'BULK, v1'
    ] AS texts
    FROM payment_docs
)
