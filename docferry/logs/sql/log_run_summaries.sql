WITH figures AS (
    SELECT log_file, start.line_no AS run_line, line.line_no, found.label, found.number
    FROM (
        SELECT *, regexp_extract(
            line_text, '^  ([A-Za-z ]+): (\d+(?:\.\d+)?)', ['label', 'number']
        ) AS found
        FROM load_logs
    ) AS line
    ASOF JOIN run_starts AS start USING (log_file, line_no)
), texts AS (
    SELECT log_file, run_line, map(list(label), list(number)) AS figure
    FROM (
        SELECT log_file, run_line, label, arg_max(number, line_no) AS number
        FROM figures
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    start.log_file,
    start.line_no AS run_line,
    table_name,
    run_id,
    TRY_CAST(figure['Rows Read'] AS BIGINT) AS rows_read,
    TRY_CAST(figure['Rows Written'] AS BIGINT) AS rows_written,
    TRY_CAST(figure['Rows Skipped'] AS BIGINT) AS rows_skipped,
    TRY_CAST(figure['Elapsed Time'] AS BIGINT) AS elapsed_seconds,
    TRY_CAST(figure['Throughput'] AS DOUBLE) AS rows_per_sec,
    rows_written = rows_read - rows_skipped AS counts_match
FROM run_starts AS start
LEFT JOIN texts ON texts.log_file = start.log_file AND texts.run_line = start.line_no
