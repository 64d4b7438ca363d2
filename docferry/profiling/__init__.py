"""Profile a source's fields, keys, sizes and partitions before loading it."""
