SELECT * EXCLUDE (bucket) REPLACE (replace(status, chr(0), '') AS status) FROM mapped_docs
