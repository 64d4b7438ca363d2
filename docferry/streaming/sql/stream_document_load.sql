SELECT coll_name, id, arg_max(json_text, line_no) AS doc, max(line_no) AS line_no
FROM parsed_lines
WHERE id IS NOT NULL
GROUP BY ALL
