WITH events AS (
    SELECT
        *,
        coalesce(
            completed_partition,
            TRY_CAST(regexp_extract(line_text, 'Partition (\d+): Starting execution', 1) AS BIGINT)
        ) AS partition_id
    FROM read_lines
    WHERE partition_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(write_mode) OVER (PARTITION BY log_file, partition_id ORDER BY line_no DESC)
            AS stretch
    FROM events
), timed AS (
    SELECT
        log_file,
        max(line_no) AS line_no,
        partition_id,
        max(write_mode) AS write_mode,
        max(row_count) AS row_count,
        count(*) - 1 AS attempts,
        list(epoch(line_time)::BIGINT ORDER BY line_no) AS times
    FROM numbered
    WHERE stretch > 0
    GROUP BY log_file, partition_id, stretch
)
SELECT
    * EXCLUDE (times),
    times[-1] - times[-2] AS seconds,
    IF(seconds <= 0, 0, row_count / seconds) AS rows_per_sec
FROM timed
