SELECT
    log_file,
    date_trunc('minute', line_time) AS minute_start,
    count(*) AS line_count,
    count(*) FILTER (is_error) AS error_lines,
    count(write_mode) AS completions,
    coalesce(sum(row_count), 0)::BIGINT AS rows_loaded,
    error_lines > 10 AS alert
FROM read_lines
WHERE line_time IS NOT NULL
GROUP BY log_file, minute_start
