WITH samples AS (
    SELECT
        log_file,
        max(line_no) FILTER (contains(line_text, 'Initialized run ')) OVER (
            PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run_line,
        regexp_extract(
            line_text, '(?s)Partition (\d+) sample PKs \(first \d+\): (.*)', ['part', 'keys']
        ) AS found
    FROM load_logs
)
SELECT
    log_file,
    run_line,
    key_text,
    count(DISTINCT found.part::BIGINT) AS partition_count,
    min(found.part::BIGINT) AS first_partition,
    max(found.part::BIGINT) AS last_partition
FROM (SELECT *, unnest(string_split(found.keys, ', ')) AS key_text FROM samples)
WHERE key_text != ''
GROUP BY log_file, run_line, key_text
HAVING partition_count > 1
