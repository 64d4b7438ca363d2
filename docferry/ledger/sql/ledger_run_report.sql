SELECT
    table_name,
    run_id,
    coalesce(not_started, 0) AS not_started,
    coalesce(started, 0) AS started,
    coalesce(passed, 0) AS passed,
    coalesce(failed, 0) AS failed,
    coalesce(partitions - not_started - started - passed - failed, 0) AS other_status,
    coalesce(passed_rows, 0) AS rows_written,
    seconds AS elapsed_seconds,
    IF(seconds = 0, 0, rows_written / seconds) AS rows_per_sec,
    CASE
        WHEN seconds < 60 THEN seconds || 's'
        WHEN seconds < 3600 THEN printf('%dm %ds', seconds // 60, seconds % 60)
        ELSE printf('%dh %dm %ds', seconds // 3600, seconds // 60 % 60, seconds % 60)
    END AS duration_text
FROM (
    SELECT
        *,
        IF(end_time < start_time, 0, (epoch_us(end_time) - epoch_us(start_time)) // 1000000)
            AS seconds
    FROM ledger_runs
)
LEFT JOIN run_totals USING (table_name, run_id)
