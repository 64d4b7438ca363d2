SELECT
    _id AS id,
    customerid AS customer_id,
    replace(status, chr(0), '') AS status,
    replace(note, chr(0), '') AS note
FROM txn_docs
