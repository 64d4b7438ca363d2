WITH months AS (
    SELECT *, lag(month_start) OVER (PARTITION BY coll_name ORDER BY month_start) AS previous
    FROM (
        SELECT DISTINCT coll_name, date_trunc('month', dumped_at)::DATE AS month_start
        FROM parsed_lines
        WHERE body IS NOT NULL AND dumped_at IS NOT NULL
    )
    QUALIFY previous IS NOT NULL
), kinds AS (
    SELECT
        coll_name,
        date_trunc('month', dumped_at)::DATE AS month,
        field,
        string_agg(DISTINCT kind, ',' ORDER BY kind) AS names
    FROM top_members
    WHERE kind != 'null'
    GROUP BY ALL
)
SELECT
    coll_name,
    month_start,
    field,
    earlier.names AS kinds_before,
    later.names AS kinds_after,
    CASE WHEN earlier.names IS NULL THEN 'added' WHEN later.names IS NULL THEN 'removed'
        ELSE 'retyped' END AS drift
FROM (FROM months JOIN kinds USING (coll_name) WHERE month = previous) AS earlier
FULL JOIN (FROM months JOIN kinds USING (coll_name) WHERE month = month_start) AS later
    USING (coll_name, month_start, field)
WHERE earlier.names IS DISTINCT FROM later.names
