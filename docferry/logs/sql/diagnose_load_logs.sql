SELECT
    log_file,
    count(*) FILTER (is_error) AS error_lines,
    count(*) FILTER (regexp_matches(line_text, '(?i)snapshot too old')) AS snapshot_errors,
    count(*) FILTER (regexp_matches(line_text, '(?i)serialization|concurrent update'))
        AS conflict_errors,
    count(*) FILTER (regexp_matches(line_text, '(?is)connection.*(timeout|refused)'))
        AS connection_errors,
    count(*) FILTER (contains(line_text, 'completed (INSERT mode)')) AS insert_completions,
    count(*) FILTER (contains(line_text, 'completed (COPY mode)')) AS copy_completions,
    arg_max(line_text, line_no) FILTER (regexp_matches(line_text, '(?is)throughput.*rows/sec'))
        AS throughput_line,
    CASE
        WHEN insert_completions = 0 AND copy_completions = 0 THEN 'none_completed'
        WHEN insert_completions < 5 THEN 'few_completed'
        WHEN error_lines > 10 THEN 'many_errors' ELSE 'low_throughput' END AS verdict
FROM read_lines
GROUP BY log_file
