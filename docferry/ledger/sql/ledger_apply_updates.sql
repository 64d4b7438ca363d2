WITH reports AS (
    SELECT
        table_name, run_id, token_min, partition_id,
        list(status ORDER BY update_seq) AS statuses,
        list(reported_at ORDER BY update_seq) FILTER (status = 'STARTED') AS starts,
        list(run_info ORDER BY update_seq) FILTER (status != 'STARTED') AS texts
    FROM ledger_updates
    WHERE status IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name, run_id, token_min, partition_id, token_max,
    coalesce(statuses[-1], status) AS status,
    IF(starts IS NULL, start_time, starts[-1]) AS start_time,
    IF(texts IS NULL, run_info, texts[-1]) AS run_info
FROM ledger_details LEFT JOIN reports USING (table_name, run_id, token_min, partition_id)
