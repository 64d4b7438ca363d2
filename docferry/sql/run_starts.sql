-- The log lines with which a run starts.
SELECT log_file, line_no, found.name AS table_name, found.run::BIGINT AS run_id
FROM (
    SELECT *, regexp_extract(
        line_text, 'Initialized run (\d+) for table ([^ ]+) with', ['run', 'name']
    ) AS found
    FROM load_logs
)
WHERE found.run != ''
