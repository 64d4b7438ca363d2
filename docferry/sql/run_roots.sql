-- Each run with its parent, its root and the steps to that root.
WITH RECURSIVE linked AS (
    SELECT run.table_name, run.run_id, parent.run_id AS parent_id
    FROM ledger_runs AS run
    LEFT JOIN ledger_runs AS parent
        ON parent.table_name = run.table_name AND parent.run_id = run.prev_run_id
        AND parent.run_id != 0 AND parent.run_id < run.run_id
), descent AS (
    SELECT *, run_id AS root_run_id, 0 AS depth FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.*, root_run_id, depth + 1
    FROM linked
    JOIN descent ON linked.table_name = descent.table_name AND linked.parent_id = descent.run_id
)
SELECT * FROM descent
