-- The transactions in the columns of the flat target, with their bucket.
SELECT * EXCLUDE (feed_seq) FROM mapped_rows WHERE feed_seq IS NULL
