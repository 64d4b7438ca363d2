SELECT
    _id AS id,
    json_merge_patch('{}', json_object(
        '_id', _id, 'customerid', customerid, 'ordertotal', ordertotal, 'status', status,
        'createdat', createdat, 'note', note, 'shipping', shipping,
        'basket', list_transform(basket, lambda item: json_merge_patch('{}', to_json(item)))
    ))::VARCHAR AS doc
FROM txn_docs
