"""Tests for streaming jobs with late data, duplicate delivery, restarts and crashes."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from docferry.operators.mapping import FlatMapping, MappingError
from docferry.plans.load import LoadPlan
from docferry.plans.repair import repair
from docferry.sinks.table_store import TableStore
from docferry.sinks.target import WriteMode
from docferry.streaming import loads, monitors
from tests.helpers import assert_rows_equal, frame, parse_utc

FEED_SCHEMA = "id string, value int, seq long"
PLAN = LoadPlan("things", FlatMapping(omit=("seq",)), key=["id"], order_by="seq")


class CrashingStore(TableStore):
    """Store that fails once, after committing the second batch but before Spark checkpoints it."""

    crashed = False

    def commit(self, *changes, batch=None):
        super().commit(*changes, batch=batch)
        if batch and 1 in batch.values() and not self.crashed:
            self.crashed = True
            raise OSError("power cut")


@pytest.fixture
def store(spark, tmp_path):
    return CrashingStore(spark, str(tmp_path / "target"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that streams two batches, restarting between them and after the store crashes."""

    def run_stream(job, schema: str, first_batch: list, second_batch: list) -> None:
        input_dir = str(tmp_path / "inbox")
        df = frame(spark, schema, first_batch)
        df.coalesce(1).write.parquet(input_dir)
        writer = job(spark.readStream.schema(df.schema).parquet(input_dir)).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()
        frame(spark, schema, second_batch).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            writer.start().awaitTermination()
        writer.start().awaitTermination()

    return run_stream


def test_replace_mode_does_not_overwrite_newer_rows_with_late_data(store, deliver):
    plan = replace(PLAN, mode=WriteMode.REPLACE)
    table = store.table("t")
    first_batch = [("a", None, 9), ("b", 1, 2)]
    second_batch = [("a", 5, 3), ("b", 2, 4), (None, 0, 5)]
    deliver(
        lambda stream: loads.stream_load(stream, plan, table),
        FEED_SCHEMA,
        first_batch,
        second_batch,
    )
    assert_rows_equal(table.read(), [("a", None, 9), ("b", 2, 4)])
    with pytest.raises(MappingError, match="ranks its rows"):
        repair(table.read().drop(loads.SEQUENCE), table)


def test_insert_ignore_mode_counts_each_batch_once(store, deliver):
    plan = replace(PLAN, mode=WriteMode.INSERT_IGNORE)
    table = store.table("t")
    first_batch = [("a", 1, 1), ("a", 2, 2)]
    second_batch = [("a", 3, 3), ("b", 4, 4), (None, 5, 5)]
    deliver(
        lambda stream: loads.stream_load(stream, plan, table),
        FEED_SCHEMA,
        first_batch,
        second_batch,
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 4)])
    assert_rows_equal(
        store.table(loads.BATCH_LOG).read(), [("t", 0, 1, 1, 0), ("t", 1, 1, 1, 1)]
    )


def test_redelivered_rows_are_deduplicated_across_batches(store, deliver):
    event_time = parse_utc("2025-07-01 10:59:59")
    first_batch = [(63, event_time, "a"), (64, event_time, None), (-1, None, "b")]
    second_batch = [(63, event_time, "a"), (64, event_time, None), (0, event_time, "c")]
    monitor = monitors.LOAD_COUNTERS
    deliver(
        lambda stream: monitor.watch(stream, store),
        "txn_feed",
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        monitor.read(store),
        [
            (parse_utc("2025-07-01 10:00"), 3, 1, 2, 2 / 3600, 64),
            (None, 1, 0, 1, None, -1),
        ],
    )


def test_late_report_does_not_reopen_completed_partition(store, deliver):
    event_time = parse_utc("2025-07-01")
    first_batch = [
        (5, "t", 1, 0, 0, "PASS", "rows_written=30"),
        (2, "t", 1, 1, 1, "STARTED", "rows_written=9"),
    ]
    second_batch = [
        (1, "t", 1, 0, 0, "STARTED", "rows_written=10", event_time),
        (3, "t", 1, 1, 1, "STARTED"),
    ]
    monitor = monitors.RUN_PROGRESS
    deliver(
        lambda stream: monitor.watch(stream, store),
        "ledger_updates",
        first_batch,
        second_batch,
    )
    assert_rows_equal(monitor.read(store), [("t", 1, 2, 1, 1, 0, 30, event_time)])


def test_per_minute_error_counts_accumulate_across_batches_and_compaction(
    store, deliver
):
    lines = [
        ("a.log", line_no, f"2025-07-01 10:00:{line_no:02} it FAILED")
        for line_no in range(11)
    ]
    monitor = monitors.LOG_HEALTH
    deliver(
        lambda stream: monitor.watch(stream, store, 1),
        "load_logs",
        lines[:6],
        lines[6:],
    )
    assert len(store.table(monitor.name).layout.paths) == 1
    assert_rows_equal(
        monitor.read(store),
        [("a.log", parse_utc("2025-07-01 10:00"), 11, 11, 0, 0, True)],
    )
