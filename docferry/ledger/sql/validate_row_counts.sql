SELECT
    table_name,
    run_id,
    TRY_CAST(regexp_extract(run_info, 'Rows Read: (\d*)', 1) AS BIGINT) AS rows_read,
    TRY_CAST(regexp_extract(run_info, 'Rows Written: (\d*)', 1) AS BIGINT) AS rows_written,
    TRY_CAST(regexp_extract(run_info, 'Rows Skipped: (\d*)', 1) AS BIGINT) AS rows_skipped,
    rows_written - rows_read + rows_skipped AS difference,
    CASE sign(difference)
        WHEN 0 THEN 'match' WHEN 1 THEN 'duplicates_or_retries' WHEN -1 THEN 'write_failures'
        ELSE 'unknown' END AS verdict,
    coalesce(passed_rows, 0) AS partition_rows,
    partition_rows = rows_written AS partitions_agree
FROM ledger_runs LEFT JOIN run_totals USING (table_name, run_id)
WHERE status = 'ENDED'
