SELECT * EXCLUDE (bucket), IF(bucket < 10, 1, 2)::BIGINT AS migration_run_id FROM mapped_docs
