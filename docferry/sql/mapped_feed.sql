-- The feed's rows with an id, numbered from the first and from the last of that id.
SELECT
    *,
    row_number() OVER (PARTITION BY id ORDER BY feed_seq) AS from_first,
    row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) AS from_last
FROM mapped_rows
WHERE feed_seq IS NOT NULL AND id IS NOT NULL
