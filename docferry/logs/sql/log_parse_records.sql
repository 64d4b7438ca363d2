WITH parsed AS (
    SELECT
        *,
        regexp_extract(
            line_text,
            '(?s)^.{19} (DEBUG|INFO|WARN|ERROR) +\[([^\]]+)\] ([^ ]+) - (.*)',
            ['level', 'thread', 'source', 'message']
        ) AS header,
        line_time IS NOT NULL AND header['level'] != '' AS is_header
    FROM read_lines
), numbered AS (
    SELECT *, count(*) FILTER (is_header) OVER (PARTITION BY log_file ORDER BY line_no) AS record
    FROM parsed
)
SELECT
    log_file,
    min(line_no) AS line_no,
    min(line_time) FILTER (is_header) AS logged_at,
    min(header.level) FILTER (is_header) AS log_level,
    min(header.thread) FILTER (is_header) AS thread,
    min(header.source) FILTER (is_header) AS source,
    string_agg(IF(is_header, header.message, line_text), chr(10) ORDER BY line_no) AS message,
    count(*) AS line_count
FROM numbered
GROUP BY log_file, record
