SELECT
    'accountid=' || coalesce(accountid::TEXT, 'NULL')
        || '|entryno=' || coalesce(entryno::TEXT, 'NULL') AS key_text,
    count(*) AS row_count,
    min(_id) AS first_id,
    max(_id) AS last_id,
    accountid IS NULL OR entryno IS NULL AS has_null,
    count(DISTINCT [amount]) > 1 AS amounts_differ
FROM payment_docs
GROUP BY accountid, entryno
HAVING row_count > 1
