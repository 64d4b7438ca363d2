WITH newest AS (
    SELECT table_name, run_id
    FROM ledger_runs
    QUALIFY run_id = max(run_id) OVER (PARTITION BY table_name)
        AND status IS DISTINCT FROM 'NOT_STARTED'
)
SELECT
    table_name,
    (SELECT max(run_id) + 1 FROM (FROM ledger_runs UNION ALL BY NAME FROM ledger_details))
        AS run_id,
    token_min,
    partition_id,
    token_max,
    'NOT_STARTED' AS status,
    part.run_id AS prev_run_id,
    'MIGRATE' AS run_type,
    'STARTED' AS run_status
FROM ledger_details AS part SEMI JOIN newest USING (table_name, run_id)
WHERE part.status IN ('NOT_STARTED', 'STARTED', 'FAIL')
