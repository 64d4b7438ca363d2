SELECT
    table_name,
    run_id,
    root_run_id,
    depth,
    count(*) OVER (PARTITION BY table_name, root_run_id) AS chain_runs,
    NOT EXISTS (
        FROM run_roots AS child
        WHERE child.table_name = run.table_name AND child.parent_id = run.run_id
    ) AS is_last
FROM run_roots AS run
