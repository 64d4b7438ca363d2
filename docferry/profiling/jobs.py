"""Predefined jobs that profile the sources in a data directory before a load."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from docferry.datasets import TRANSACTION_KEY, TRANSACTIONS
from docferry.functions.keys import DEFAULT_BUCKETS
from docferry.operators.ranges import RangeSplit
from docferry.profiling import casts, ids, keys, partitions, paths, schemas, sketches
from docferry.sinks.hosts import Hosts
from docferry.sources.tables import read_table

HOSTS = "node-1.db.example,node-2.db.example,node-3.db.example"
KEY_SETTINGS = MappingProxyType({"sessions": ("customerId",)})


def _read_raw_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_docs")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "txn_feed")
        .drop("read_at")
        .withColumnRenamed("_id", "id")
    )


def infer_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each schemaless collection's top-level columns and types from all its documents."""
    return schemas.infer_schema(_read_raw_docs(spark, data_dir))


def sampled_schema_inference(
    spark: SparkSession, data_dir: str, sample_size: int = schemas.SAMPLE_DOCUMENTS
) -> DataFrame:
    """Infer each collection's schema cheaply from a deterministic sample of its documents."""
    return schemas.sample_schema(_read_raw_docs(spark, data_dir), sample_size)


def profile_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested path and JSON type, to decide what to flatten and what to keep as JSON."""
    return paths.count_nested_paths(_read_raw_docs(spark, data_dir))


def schema_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that are added, are removed or change type from one month to the next."""
    return schemas.schema_drift(_read_raw_docs(spark, data_dir))


def mapping_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate field mappings against the documents: lineage, missing sources, name collisions."""
    mappings = read_table(spark, data_dir, "field_mappings")
    lines = schemas.mapped_lines(_read_raw_docs(spark, data_dir), mappings)
    return schemas.mapping_check(schemas.field_counts(lines), mappings)


def id_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each collection's ids by format and report whether its key can be a UUID."""
    return ids.profile_id_shapes(_read_raw_docs(spark, data_dir))


def id_text_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct ids that map to the same string key and would overwrite each other."""
    return ids.find_id_collisions(_read_raw_docs(spark, data_dir))


def resolved_key_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, Sequence[str]] = KEY_SETTINGS,
) -> DataFrame:
    """Resolve each collection's key from settings, metadata or the default, and list duplicates."""
    declared_keys = ids.resolve_declared_keys(
        read_table(spark, data_dir, "field_mappings"), settings
    )
    return ids.find_duplicate_document_keys(
        _read_raw_docs(spark, data_dir), declared_keys
    )


def range_split_by_id(
    spark: SparkSession,
    data_dir: str,
    field: str = "_id",
    strategy: str = "sample",
    ranges: int = 16,
) -> DataFrame:
    """Split the transactions into key ranges of roughly equal size for parallel reads."""
    ranges_df = RangeSplit(field, strategy, ranges).describe(
        read_table(spark, data_dir, "txn_docs")
    )
    return ranges_df.withColumnsRenamed({"min_key": "min_id", "max_key": "max_id"})


def range_split_skewed_key(
    spark: SparkSession, data_dir: str, field: str = "customerid", ranges: int = 16
) -> DataFrame:
    """Split the transactions on a skewed, nullable field, keeping equal values in one range."""
    return RangeSplit(field, ranges=ranges).describe_skew(
        read_table(spark, data_dir, "txn_docs")
    )


def bucket_endpoint_balance(
    spark: SparkSession,
    data_dir: str,
    hosts: str = HOSTS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Report each bucket's size and database host to reveal load imbalance."""
    source = read_table(spark, data_dir, "txn_docs")
    return partitions.profile_host_balance(source, ["_id"], Hosts.parse(hosts), buckets)


def write_batches(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int = partitions.BATCH_ROWS,
    progress_rows: int = partitions.PROGRESS_ROWS,
) -> DataFrame:
    """Split each bucket of a load into write batches and mark where progress is recorded."""
    source = read_table(spark, data_dir, "txn_docs")
    return partitions.plan_write_batches(source, "_id", batch_rows, progress_rows)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that a flat load of the transactions would set to null, round or alter."""
    target_types = {
        "ordertotal": "decimal(18,2)",
        "createdat": "timestamp",
        "note": "string",
    }
    return casts.profile_cast_losses(
        read_table(spark, data_dir, "txn_docs"), target_types, "_id"
    )


def text_column_sizes(
    spark: SparkSession, data_dir: str, limit: int = casts.TEXT_LIMIT
) -> DataFrame:
    """Profile the flat target's text column sizes, as one oversized value fails a whole bucket."""
    mapping = replace(TRANSACTIONS, omit=(), strip_nul=("note",))
    return casts.profile_text_sizes(
        mapping.apply(read_table(spark, data_dir, "txn_docs")), limit
    )


def append_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed keys that would make a plain bulk append fail."""
    target = read_table(spark, data_dir, "txn_target")
    return keys.find_append_conflicts(
        _read_feed(spark, data_dir), target, TRANSACTION_KEY, "feed_seq"
    )


def insert_partition_counts(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Count the feed rows per bucket that an insert-mode load would insert and skip."""
    target = read_table(spark, data_dir, "txn_target")
    return keys.insert_counts(
        _read_feed(spark, data_dir), target, TRANSACTION_KEY, buckets
    )


def partition_key_samples(
    spark: SparkSession, data_dir: str, sample_size: int = keys.SAMPLED_KEYS
) -> DataFrame:
    """Sample the first distinct keys in each bucket to help detect duplicates."""
    return keys.sample_first_keys(
        _read_feed(spark, data_dir), TRANSACTION_KEY, "feed_seq", sample_size
    )


def duplicate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate composite keys in the payments and report whether their amounts differ."""
    payments = read_table(spark, data_dir, "payment_docs")
    duplicates = keys.find_duplicate_keys(
        payments, ["accountid", "entryno"], "_id", compare="amount"
    )
    return duplicates.withColumnRenamed("values_differ", "amounts_differ")


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap between source, feed and target to help choose a write mode."""
    key_columns = {"txn_docs": "_id", "txn_feed": "_id", "txn_target": "id"}
    key_sets = {
        table: read_table(spark, data_dir, table).select(name)
        for table, name in key_columns.items()
    }
    pairs = [
        ("txn_docs", "txn_target"),
        ("txn_feed", "txn_target"),
        ("txn_feed", "txn_docs"),
    ]
    return sketches.estimate_key_overlap(key_sets, pairs)


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document sizes per collection, to size write batches and buffers."""
    return sketches.profile_document_sizes(_read_raw_docs(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters in candidate partition keys that would overload individual shards."""
    candidates = [
        ("txn_docs", "customerid"),
        ("txn_feed", "_id"),
        ("payment_docs", "accountid"),
    ]
    field_dfs = {
        f"{table}.{name}": read_table(spark, data_dir, table).select(name)
        for table, name in candidates
    }
    return sketches.find_heavy_hitters(field_dfs, share)
