WITH logged AS (
    SELECT
        table_name, run_id, completed_partition AS partition_id,
        sum(row_count)::BIGINT AS logged_rows
    FROM read_lines AS line
    ASOF JOIN run_starts AS starts
        ON line.log_file = starts.log_file AND line.line_no > starts.line_no
    WHERE completed_partition IS NOT NULL
    GROUP BY ALL
), recorded AS (
    SELECT
        table_name, run_id, partition_id,
        count(*) FILTER (status IS DISTINCT FROM 'PASS') AS unpassed,
        (sum(TRY_CAST(regexp_extract(run_info, 'rows_written=(\d+)', 1) AS BIGINT))
            FILTER (status = 'PASS'))::BIGINT AS ledger_rows
    FROM ledger_details
    GROUP BY ALL
)
SELECT
    logged.*,
    ledger_rows,
    CASE
        WHEN unpassed IS NULL THEN 'not_in_ledger'
        WHEN unpassed > 0 THEN 'not_passed'
        WHEN ledger_rows IS DISTINCT FROM logged_rows THEN 'count_differs' ELSE 'ok' END AS finding
FROM logged LEFT JOIN recorded USING (table_name, run_id, partition_id)
