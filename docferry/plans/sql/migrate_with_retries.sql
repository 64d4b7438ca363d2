WITH sizes AS (
    SELECT partition_id, count(id) AS total,
           CASE partition_id WHEN 3 THEN 2 WHEN 10 THEN 3 ELSE 1 END AS attempts
    FROM range(16) AS partitions(partition_id) LEFT JOIN mapped_docs ON bucket = partition_id
    GROUP BY partition_id
), attempts AS (
    SELECT partition_id, attempt, attempt = attempts AS passes,
           if(passes, total, total // 2) AS written, written // 10000 + 2 AS reports
    FROM sizes, generate_series(1, attempts) AS numbers(attempt)
)
SELECT
    partition_id,
    attempt::INT AS attempt,
    report_no::INT AS report_no,
    CASE WHEN report_no < reports THEN 'STARTED' WHEN passes THEN 'PASS' ELSE 'FAIL' END AS status,
    if(report_no = reports, written, nullif(report_no - 1, 0) * 10000) AS rows_written,
    if(status = 'PASS', written, NULL) AS stored_rows
FROM attempts, generate_series(1, reports) AS numbers(report_no)
