SELECT
    table_name,
    CASE
        WHEN regexp_matches(run_info, '(?i)snapshot too old') THEN 'snapshot'
        WHEN regexp_matches(run_info, '(?i)serialization|concurrent update') THEN 'conflict'
        WHEN regexp_matches(run_info, '(?is)connection.*(timeout|refused)') THEN 'connection'
        ELSE 'other' END AS cause,
    count(*) AS failures,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT (token_min, partition_id)) AS partition_count,
    coalesce(
        sum(TRY_CAST(regexp_extract(run_info, '(?s).*rows_written=(\d*)', 1) AS BIGINT)), 0
    )::BIGINT AS rows_rolled_back,
    max(run_id) AS last_run_id
FROM ledger_details
WHERE status = 'FAIL'
GROUP BY ALL
