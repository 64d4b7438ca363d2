SELECT
    log_file,
    kind,
    (row_number() OVER (PARTITION BY log_file, kind ORDER BY line_no))::INTEGER AS excerpt_no,
    line_no,
    line_text
FROM (
    SELECT *, 'error' AS kind FROM read_lines WHERE is_error
    QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY line_no) <= 5
    UNION ALL
    SELECT *, 'completion' FROM read_lines WHERE line_text LIKE '%completed%mode%'
    QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY line_no DESC) <= 5
)
