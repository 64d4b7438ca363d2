SELECT
    table_name,
    root_run_id,
    runs,
    count(passes) AS partition_count,
    count(*) FILTER (passes = 0) AS never_passed,
    count(*) FILTER (passes = 1) AS passed_once,
    count(*) FILTER (passes > 1) AS passed_again,
    partition_count > 0 AND never_passed = 0 AS complete
FROM (SELECT table_name, root_run_id, count(*) AS runs FROM run_roots GROUP BY ALL)
LEFT JOIN (
    SELECT table_name, root_run_id, count(*) FILTER (status = 'PASS') AS passes
    FROM run_roots JOIN ledger_details USING (table_name, run_id)
    GROUP BY table_name, root_run_id, token_min, partition_id
) USING (table_name, root_run_id)
GROUP BY table_name, root_run_id, runs
