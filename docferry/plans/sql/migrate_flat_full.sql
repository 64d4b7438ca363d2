SELECT
    mapped_docs.* EXCLUDE (bucket),
    replace(note, chr(0), '') AS note,
    json_merge_patch('{}', to_json(shipping))::VARCHAR AS shipping,
    to_json(list_transform(basket, lambda item: json_merge_patch('{}', to_json(item))))::VARCHAR
        AS basket
FROM mapped_docs JOIN txn_docs ON id = _id
