-- Each run with partitions: their number by status, and the rows that the passed ones wrote.
SELECT
    table_name,
    run_id,
    count(*) AS partitions,
    count(*) FILTER (status = 'NOT_STARTED') AS not_started,
    count(*) FILTER (status = 'STARTED') AS started,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed,
    CAST(sum(TRY_CAST(regexp_extract(run_info, 'rows_written=(\d+)', 1) AS BIGINT))
        FILTER (status = 'PASS') AS BIGINT) AS passed_rows
FROM ledger_details
GROUP BY ALL
