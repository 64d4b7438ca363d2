-- The last exported line of each purchase.
SELECT id, json_text AS doc, line_no
FROM parsed_lines
WHERE coll_name = 'purchases' AND id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
