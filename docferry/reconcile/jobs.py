"""Predefined jobs that reconcile the targets in a data directory against their sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.datasets import (
    TRANSACTION_KEY,
    TRANSACTIONS,
    read_mapped_transactions,
    read_purchase_lines,
)
from docferry.functions.times import utc_month
from docferry.operators.dedupe import deduplicate_by_key
from docferry.reconcile import checksums, documents, rows
from docferry.sources.tables import read_table


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_mapped_transactions(spark, data_dir), read_table(
        spark, data_dir, "txn_target"
    )


def validate_checksum_sample(
    spark: SparkSession, data_dir: str, sample_size: int = checksums.SAMPLE_SIZE
) -> DataFrame:
    """Spot-check a load by comparing row checksums for a deterministic sample of source keys."""
    return checksums.check_sample(
        *_read_source_and_target(spark, data_dir), TRANSACTION_KEY, sample_size
    ).rows


def reconcile_bucket_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums per bucket to find the buckets that need reloading."""
    return checksums.compare_bucket_checksums(
        *_read_source_and_target(spark, data_dir), TRANSACTION_KEY
    )


def locate_mismatch_ranges(
    spark: SparkSession, data_dir: str, max_rows: int = checksums.RANGE_ROWS
) -> DataFrame:
    """Narrow checksum mismatches down to key ranges small enough to reload individually."""
    return checksums.find_mismatch_ranges(
        *_read_source_and_target(spark, data_dir), TRANSACTION_KEY, max_rows
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction that is missing, extra or changed in the target."""
    diff_df = rows.diff_rows(*_read_source_and_target(spark, data_dir), TRANSACTION_KEY)
    return diff_df.select(*TRANSACTION_KEY, "outcome", "changed_columns")


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the equal, lost, gained and altered values in each target column."""
    return rows.diff_columns(*_read_source_and_target(spark, data_dir), TRANSACTION_KEY)


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and months whose mismatched row counts or order totals block sign-off."""
    group_cols = {
        "customer_id": F.col("customer_id"),
        "month_start": utc_month(F.col("created_at")),
    }
    return rows.compare_control_totals(
        *_read_source_and_target(spark, data_dir), group_cols, "order_total"
    )


def replace_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of the feed, reporting what it would insert, update or leave unchanged."""
    feed = (
        read_table(spark, data_dir, "txn_feed")
        .filter("_id IS NOT NULL")
        .drop("read_at")
    )
    incoming = TRANSACTIONS.apply(
        deduplicate_by_key(feed, ["_id"], "feed_seq"), "feed_seq"
    )
    target = read_table(spark, data_dir, "txn_target")
    return rows.preview_upsert(incoming, target, TRANSACTION_KEY, carry=["feed_seq"])


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchases export with its document table by id, using semantic JSON equality."""
    target = read_table(spark, data_dir, "doc_target")
    return documents.diff_documents(read_purchase_lines(spark, data_dir), target)


def reconcile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level fields lost, gained or altered in the purchases document table."""
    target = read_table(spark, data_dir, "doc_target")
    return documents.diff_document_fields(read_purchase_lines(spark, data_dir), target)
