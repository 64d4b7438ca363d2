WITH latest AS (
    SELECT DISTINCT ON (table_name, run_id, token_min, partition_id) *
    FROM ledger_updates
    WHERE status IS NOT NULL
    ORDER BY update_seq DESC
), states AS (
    SELECT
        table_name,
        run_id,
        coalesce(latest.status, part.status) AS state,
        IF(latest.status IS NULL, part.run_info, latest.run_info) AS text
    FROM ledger_details AS part
    LEFT JOIN latest USING (table_name, run_id, token_min, partition_id)
)
SELECT
    table_name,
    run_id,
    'ENDED' AS status,
    TIMESTAMPTZ '2025-07-15 00:00:00+00' AS end_time,
    count(*) AS partitions_completed,
    coalesce(sum(TRY_CAST(regexp_extract(text, 'rows_written=(\d+)', 1) AS BIGINT)), 0)::BIGINT
        AS rows_written,
    coalesce(sum(TRY_CAST(regexp_extract(text, 'rows_skipped=(\d+)', 1) AS BIGINT)), 0)::BIGINT
        AS rows_skipped
FROM states SEMI JOIN (FROM ledger_runs WHERE status = 'STARTED') USING (table_name, run_id)
GROUP BY table_name, run_id
HAVING count(*) = count(*) FILTER (state = 'PASS')
