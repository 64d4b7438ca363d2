SELECT coll_name, id, arg_min(json_text, line_no) AS doc
FROM parsed_lines
WHERE id IS NOT NULL
GROUP BY ALL
