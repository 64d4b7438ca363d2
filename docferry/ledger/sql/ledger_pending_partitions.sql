SELECT
    table_name, run_id, token_min, partition_id, token_max, part.status, part.run_info,
    (
        SELECT min(later.run_id)
        FROM ledger_runs AS later
        WHERE later.table_name = run.table_name AND later.prev_run_id = run.run_id
            AND later.prev_run_id != 0 AND later.run_id > run.run_id
    ) AS resumed_by
FROM ledger_details AS part JOIN ledger_runs AS run USING (table_name, run_id)
WHERE part.status IN ('NOT_STARTED', 'STARTED', 'FAIL')
    AND run.status IS DISTINCT FROM 'NOT_STARTED'
