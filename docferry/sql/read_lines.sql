-- Each log line with its time, whether it speaks of an error, and any completion that it reports.
SELECT
    log_file,
    line_no,
    line_text,
    timezone('UTC', try_strptime(
        regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S'
    )) AS line_time,
    regexp_matches(line_text, '(?i)error|failed|exception') AS is_error,
    TRY_CAST(completion.part AS BIGINT) AS completed_partition,
    nullif(completion.mode, '') AS write_mode,
    TRY_CAST(completion.size AS BIGINT) AS row_count
FROM (
    SELECT *, regexp_extract(
        line_text,
        'Partition (\d+) completed \((INSERT|COPY) mode\): (\d+) rows',
        ['part', 'mode', 'size']
    ) AS completion
    FROM load_logs
)
