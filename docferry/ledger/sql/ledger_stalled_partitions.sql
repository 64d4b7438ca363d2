WITH last_reports AS (
    SELECT *, epoch_us(max(reported_at) OVER ()) - epoch_us(reported_at) AS silence
    FROM ledger_updates
    WHERE status IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, run_id, token_min, partition_id
        ORDER BY reported_at DESC, update_seq DESC
    )
)
SELECT
    table_name, run_id, token_min, partition_id,
    reported_at AS last_reported_at,
    silence // 1000000 AS silent_seconds,
    coalesce(TRY_CAST(regexp_extract(run_info, '(?s).*rows_written=(\d*)', 1) AS BIGINT), 0)
        AS rows_written
FROM last_reports
WHERE status = 'STARTED' AND silence > 800000000
