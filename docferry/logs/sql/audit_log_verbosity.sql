SELECT
    log_file,
    count(*) AS total_lines,
    count(*) FILTER (line_text ILIKE '%debug%') AS debug_lines,
    count(*) FILTER (line_text ILIKE '%info%') AS info_lines,
    count(*) FILTER (line_text ILIKE '%warn%') AS warn_lines,
    count(*) FILTER (line_text ILIKE '%error%') AS error_lines,
    count(*) FILTER (line_text ILIKE '%select count(*)%') AS count_query_lines,
    count(*) FILTER (line_text ILIKE '%CodeGenerator%Code generated%') AS codegen_lines,
    count(*) FILTER (
        line_text ILIKE '%SpecificUnsafeProjection%'
        OR line_text ILIKE '%class%extends%UnsafeProjection%'
        OR line_text ILIKE '%public%apply%InternalRow%'
    ) AS generated_code_lines
FROM load_logs
GROUP BY log_file
