"""Predefined streaming jobs that each replay a table from a data directory in batches."""

from pyspark.sql import DataFrame, SparkSession

from docferry.datasets import TRANSACTION_KEY, TRANSACTIONS
from docferry.plans.collections import read_documents
from docferry.plans.load import LoadPlan
from docferry.sinks.table_store import TableStore
from docferry.sinks.target import WriteMode
from docferry.sources.tables import read_table, table_path
from docferry.storage import work_folder
from docferry.streaming import loads, monitors
from docferry.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    assign_shuffled_batch,
    assign_ordered_batch,
    replay_batches,
)


def _create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_folder(spark, "stream"))


def _load_feed(
    spark: SparkSession, data_dir: str, mode: WriteMode, batches: int
) -> DataFrame:
    feed = read_table(spark, data_dir, "txn_feed")
    table = _create_store(spark).table("transactions")
    audit_columns = {"created_by": "STREAM"}
    plan = LoadPlan(
        "feed", TRANSACTIONS, audit_columns, TRANSACTION_KEY, mode, order_by="feed_seq"
    )
    if mode is WriteMode.REPLACE:
        batch_col = assign_shuffled_batch("feed_seq", batches=batches)
    else:
        batch_col = assign_ordered_batch(feed, "feed_seq", batches)
    seed_path = table_path(data_dir, "txn_target")
    replay_batches(
        feed,
        batch_col,
        lambda stream_df: loads.stream_load(stream_df, plan, table, copy_of=seed_path),
    )
    return table.read().drop(loads.SEQUENCE)


def _run_monitor(
    monitor: monitors.Monitor, df: DataFrame, batches: int, *key_columns: str
) -> DataFrame:
    store = _create_store(df.sparkSession)
    replay_batches(
        df,
        assign_shuffled_batch(*key_columns, batches=batches),
        lambda stream_df: monitor.watch(stream_df, store),
    )
    return monitor.read(store)


def stream_replace_load(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert the feed into a copy of the flat target. Batches may arrive out of order."""
    return _load_feed(spark, data_dir, WriteMode.REPLACE, batches)


def stream_insert_ignore_load(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Insert feed rows with new keys into a copy of the flat target, batch by batch."""
    return _load_feed(spark, data_dir, WriteMode.INSERT_IGNORE, batches)


def stream_document_load(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Load export files into document tables as they arrive, quarantining invalid lines."""
    store = _create_store(spark)
    lines = read_table(spark, data_dir, "raw_docs")
    batch_col = assign_shuffled_batch("line_no", batches=batches)
    replay_batches(
        lines, batch_col, lambda stream_df: loads.stream_documents(stream_df, store)
    )
    return read_documents(store, loads.STREAMED_DOCUMENT_SCHEMA)


def stream_load_counters(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain hourly row counts for the feed, deduplicating redelivered rows."""
    feed = read_table(spark, data_dir, "txn_feed").select("feed_seq", "read_at", "_id")
    return _run_monitor(monitors.LOAD_COUNTERS, feed, batches, "feed_seq")


def stream_ledger_progress(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Track load progress from worker reports: partition counts by status and rows written."""
    reports = read_table(spark, data_dir, "ledger_updates")
    return _run_monitor(monitors.RUN_PROGRESS, reports, batches, "update_seq")


def stream_log_health(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Monitor incoming log lines and flag minutes in which a load exceeds the error threshold."""
    lines = read_table(spark, data_dir, "load_logs")
    return _run_monitor(monitors.LOG_HEALTH, lines, batches, "log_file", "line_no")
