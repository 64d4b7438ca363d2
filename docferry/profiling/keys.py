"""Detect keys that are duplicated in a source or already exist in its target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, quoted
from docferry.functions.keys import DEFAULT_BUCKETS, key_bucket, format_key
from docferry.logs.lines import INSERT_COMPLETED
from docferry.operators.buckets import aggregate_by_bucket

# Number of keys sampled per partition, and how many of those appear in a log line.
SAMPLED_KEYS, SHOWN_KEYS = 100, 10


def find_append_conflicts(
    feed: DataFrame, target: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find keys that would fail a plain append: duplicated in the feed or already in the target.

    ``versions`` counts a key's distinct rows, ignoring ``sequence_col``. Rows are grouped by
    their content first, which distributes the versions of a hot key across all tasks.
    """
    content_cols = [quoted(name) for name in feed.columns if name != sequence_col]
    versions = (
        _drop_null_keys(feed, key)
        .groupBy(*content_cols)
        .agg(
            *alias_columns(
                copies="count(*)",
                low=F.min(quoted(sequence_col)),
                high=F.max(quoted(sequence_col)),
            )
        )
    )
    key_stats = versions.groupBy(*map(quoted, key)).agg(
        *alias_columns(
            feed_rows="sum(copies)",
            versions="count(*)",
            first_seq="min(low)",
            last_seq="max(high)",
        )
    )
    return _with_in_target(key_stats, target, key).filter("feed_rows > 1 OR in_target")


def insert_counts(
    feed: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Count the rows per bucket that an insert-only load would process, insert and skip."""
    key_stats = _with_in_target(
        _drop_null_keys(feed, key).groupBy(*map(quoted, key)).count(), target, key
    )
    counts = aggregate_by_bucket(
        key_stats.withColumn("bucket", key_bucket(feed.schema, key, buckets)),
        buckets,
        processed="nvl(sum(count), 0)",
        inserted="count_if(NOT in_target)",
    ).withColumn("duplicates", F.expr("processed - inserted"))
    return counts.withColumn(
        "report_line", F.format_string(INSERT_COMPLETED, *counts.columns)
    )


def sample_first_keys(
    feed: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    sample_size: int = SAMPLED_KEYS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the first ``sample_size`` distinct keys per bucket with their occurrence counts.

    Spark applies the limit within each task before shuffling by bucket.
    """
    arrival_window = Window.partitionBy("bucket").orderBy("first_seq")
    return (
        _drop_null_keys(feed, key)
        .groupBy(*map(quoted, key))
        .agg(
            *alias_columns(first_seq=F.min(quoted(sequence_col)), times_seen="count(*)")
        )
        .withColumn("bucket", key_bucket(feed.schema, key, buckets))
        .withColumn("sample_no", F.row_number().over(arrival_window))
        .filter(f"sample_no <= {sample_size}")
        .select(
            "bucket",
            "sample_no",
            *alias_columns(key_text=format_key(key)),
            "first_seq",
            "times_seen",
        )
        .withColumn("shown", F.expr(f"sample_no <= {SHOWN_KEYS}"))
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], id_col: str, compare: str
) -> DataFrame:
    """Find duplicate keys (null-safe); ``values_differ`` flags differing ``compare`` values."""
    compare_col = quoted(compare)
    values_differ_sql = f"""
        min({compare_col}) IS DISTINCT FROM max({compare_col}) OR count({compare_col}) BETWEEN 1 AND count(*) - 1"""
    key_stats = df.groupBy(*map(quoted, key)).agg(
        *alias_columns(
            key_text=format_key(key),
            row_count="count(*)",
            first_id=F.min(quoted(id_col)),
            last_id=F.max(quoted(id_col)),
            has_null=" OR ".join(f"{quoted(name)} IS NULL" for name in key),
            values_differ=values_differ_sql,
        )
    )
    return key_stats.filter("row_count > 1").drop(*key)


def _drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def _with_in_target(
    key_stats: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    target_keys = target.select(*map(quoted, key), *alias_columns(in_target="true"))
    return key_stats.join(target_keys, list(key), "left").fillna(False, "in_target")
