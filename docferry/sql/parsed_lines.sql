-- Each export line with its document and the text of its id, where it has them.
SELECT
    *,
    CASE
        WHEN json_keys(raw_id) = ['$oid'] AND json_type(raw_id, '/$oid') = 'VARCHAR'
        THEN raw_id ->> '/$oid' ELSE raw_id ->> '$' END AS id
FROM (
    SELECT *, body -> '$._id' AS raw_id
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, TRY_CAST(json_text AS JSON) AS parsed FROM raw_docs)
    )
)
