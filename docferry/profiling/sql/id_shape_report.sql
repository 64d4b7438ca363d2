WITH shaped AS (
    SELECT
        coll_name,
        CASE
            WHEN body IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'none'
            WHEN json_type(raw_id) = 'VARCHAR' THEN IF(
                regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
                'uuid', 'text')
            WHEN json_type(raw_id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN id = (raw_id ->> '/$oid') THEN 'oid' ELSE 'other' END AS shape
    FROM parsed_lines
)
SELECT
    coll_name,
    count(*) FILTER (shape = 'malformed') AS malformed,
    count(*) FILTER (shape = 'none') AS no_id,
    count(*) FILTER (shape = 'oid') AS object_ids,
    count(*) FILTER (shape = 'uuid') AS uuid_ids,
    count(*) FILTER (shape = 'text') AS text_ids,
    count(*) FILTER (shape = 'number') AS number_ids,
    count(*) FILTER (shape = 'other') AS compound_ids,
    IF(uuid_ids > 0 AND uuid_ids + malformed + no_id = count(*), 'UUID', 'TEXT') AS id_type
FROM shaped
GROUP BY coll_name
