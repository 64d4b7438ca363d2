WITH latest AS (
    SELECT DISTINCT ON (table_name, run_id, token_min, partition_id)
        *,
        TRY_CAST(regexp_extract(run_info, '(?s).*rows_written=(\d*)', 1) AS BIGINT) AS written,
        max(reported_at) OVER (PARTITION BY table_name, run_id) AS last_reported_at
    FROM ledger_updates
    WHERE status IS NOT NULL
    ORDER BY update_seq DESC
)
SELECT
    table_name,
    run_id,
    count(*) AS partition_count,
    count(*) FILTER (status = 'STARTED') AS running,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed,
    coalesce(sum(written) FILTER (status IN ('STARTED', 'PASS')), 0)::BIGINT AS rows_written,
    last_reported_at
FROM latest
GROUP BY ALL
