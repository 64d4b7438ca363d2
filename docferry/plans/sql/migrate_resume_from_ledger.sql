WITH resumed AS (
    SELECT table_name, run_id
    FROM ledger_runs
    WHERE table_name = 'store.txn_docs'
    QUALIFY run_id = max(run_id) OVER () AND status IS DISTINCT FROM 'NOT_STARTED'
), loaded AS (
    SELECT id, customer_id, order_total, status, created_at, 'RESUME' AS created_by
    FROM mapped_docs
    WHERE NOT EXISTS (FROM resumed) OR bucket IN (
        SELECT partition_id
        FROM ledger_details SEMI JOIN resumed USING (table_name, run_id)
        WHERE status IN ('NOT_STARTED', 'STARTED', 'FAIL')
    )
)
SELECT * FROM txn_target ANTI JOIN loaded USING (id)
UNION ALL
SELECT * FROM loaded
