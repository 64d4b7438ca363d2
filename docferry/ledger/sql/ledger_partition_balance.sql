SELECT
    table_name,
    run_id,
    count(*) AS partition_count,
    sum(size)::BIGINT AS rows_written,
    min(size) AS smallest_rows,
    max(size) AS largest_rows,
    first(partition_id ORDER BY size DESC, partition_id DESC) AS largest_partition,
    largest_rows / nullif(avg(size), 0) AS imbalance
FROM (
    SELECT *, TRY_CAST(regexp_extract(run_info, 'rows_written=(\d+)', 1) AS BIGINT) AS size
    FROM ledger_details
    WHERE status = 'PASS' AND size IS NOT NULL
)
GROUP BY table_name, run_id
