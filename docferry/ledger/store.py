"""Ledger storage for runs, partitions, key ranges and status reports."""

import threading
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docferry.ledger.states import IS_PENDING, NOT_STARTED, PARTITION_KEY, RUN_KEY
from docferry.sinks.table_store import Change, Layout, Table, TableStore
from docferry.sources.tables import SCHEMAS

RUNS, PARTITIONS, PROGRESS, RANGES = "runs", "partitions", "progress", "ranges"
# A range covers ``above < key <= up_to``; a null bound leaves that side unbounded.
RANGES_SCHEMA = (
    "table_name string, run_id bigint, partition_id bigint, split_by string, above string,"
    " up_to string"
)

LocalRows = Sequence[Mapping[str, object]]
Rows = DataFrame | LocalRows

_STAMP_LOCK = threading.Lock()
_last_stamp = 0


def _next_stamp() -> dict[str, object]:
    """Return a report timestamp and a nanosecond sequence number, strictly increasing per process."""
    global _last_stamp
    with _STAMP_LOCK:
        _last_stamp = max(_last_stamp + 1, time.time_ns())
        return {"update_seq": _last_stamp, "reported_at": datetime.now(UTC)}


class DuplicateRunError(ValueError):
    """Raised when a table already has a run with the given id."""


class Ledger:
    """A run ledger stored in a directory. Its tables are created if they do not exist.

    A new ledger can be initialized from existing Parquet tables of runs and partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runs_copy_of: str | None = None,
        partitions_copy_of: str | None = None,
    ):
        self.store = TableStore(spark, path)
        layouts = {
            RUNS: Layout.of(SCHEMAS["ledger_runs"], RUN_KEY, copy_of=runs_copy_of),
            PARTITIONS: Layout.of(
                SCHEMAS["ledger_details"], PARTITION_KEY, copy_of=partitions_copy_of
            ),
            PROGRESS: Layout.of(SCHEMAS["ledger_updates"]),
            RANGES: Layout.of(RANGES_SCHEMA),
        }
        self.store.create(layouts)
        self.runs, self.partitions, self.progress, self.ranges = map(
            self.store.table, layouts
        )

    def record(
        self,
        runs: Rows = (),
        partitions: Rows = (),
        reports: LocalRows = (),
        ranges: LocalRows = (),
    ) -> None:
        """Upsert runs and partitions, and append reports and ranges, in a single commit.

        Each report is assigned its own timestamp and sequence number.
        """
        stamped_reports = [{**report, **_next_stamp()} for report in reports]
        appends = [
            Change(table.name, add=[self.store.stage_local(rows, table.layout.schema)])
            for table, rows in ((self.progress, stamped_reports), (self.ranges, ranges))
            if rows
        ]
        upserts = [
            *self._patch(self.runs, runs),
            *self._patch(self.partitions, partitions),
        ]
        self.store.commit(*upserts, *appends)

    def range_bounds(self, run: Row) -> tuple[str, list[str]] | None:
        """Return a run's split key and the upper bounds of all but its last range, if recorded."""
        run_filter = (F.col("table_name") == run.table_name) & (
            F.col("run_id") == run.run_id
        )
        ranges = (
            self.ranges.read().filter(run_filter).collect()
            if self.ranges.layout.paths
            else []
        )
        ranges.sort(key=itemgetter("partition_id"))
        return (
            (ranges[0].split_by, [row.up_to for row in ranges[:-1]]) if ranges else None
        )

    def add_runs(self, runs: DataFrame, partitions: DataFrame) -> None:
        """Insert new runs and their partitions; raise ``DuplicateRunError`` if a run exists."""
        duplicate = (
            self.runs.read().join(runs, RUN_KEY, "left_semi").select(*RUN_KEY).first()
        )
        if duplicate:
            raise DuplicateRunError(
                f"Table {duplicate.table_name} already has a run {duplicate.run_id}"
            )
        self.record(runs, partitions)

    def find_run(self, table_name: str, run_id: int | None = None) -> Row | None:
        """Return a table's run with the given id (the latest by default), or None if not found."""
        if not self.runs.layout.paths:
            return None
        runs = self.runs.read().filter(F.col("table_name") == table_name)
        if run_id is not None:
            runs = runs.filter(F.col("run_id") == run_id)
        return runs.orderBy(F.desc("run_id")).first()

    def new_run_id(
        self, table_names: Sequence[str], requested_id: int | None = None
    ) -> int:
        """Return an unused run id for the tables; raise if ``requested_id`` is already in use.

        Defaults to the current epoch second or the highest existing id plus one, if that is larger.
        """
        latest = None
        if self.runs.layout.paths:
            runs = self.runs.read().filter(F.col("table_name").isin(list(table_names)))
            if requested_id is not None:
                runs = runs.filter(F.col("run_id") == requested_id)
            latest = runs.select(*RUN_KEY).orderBy(F.desc("run_id")).first()
        if requested_id is None:
            return max(int(time.time()), latest.run_id + 1 if latest else 0)
        if latest:
            raise DuplicateRunError(
                f"Table {latest.table_name} already has a run {requested_id}"
            )
        return requested_id

    def pending_buckets(self, run: Row | None, num_buckets: int) -> list[int]:
        """Return a run's pending bucket ids, or all ids if the run is None or never started."""
        if run is None or run.status == NOT_STARTED:
            return list(range(num_buckets))
        pending = (
            self.partitions.read()
            .filter(
                (F.col("table_name") == run.table_name)
                & (F.col("run_id") == run.run_id)
            )
            .filter(f"{IS_PENDING} AND partition_id BETWEEN 0 AND {num_buckets - 1}")
        )
        return sorted(
            row[0] for row in pending.select("partition_id").distinct().collect()
        )

    def _patch(self, table: Table, rows: Rows) -> list[Change]:
        schema = table.layout.schema
        if isinstance(rows, DataFrame):
            return [Change(table.name, patch=[self.store.stage(rows.to(schema))])]
        return (
            [Change(table.name, patch=[self.store.stage_local(rows, schema)])]
            if rows
            else []
        )


class LedgerBatch:
    """Buffers rows from many short runs and writes only their latest state in a single commit."""

    def __init__(self):
        self._runs, self._partitions = {}, {}

    def record(
        self, runs: LocalRows = (), partitions: LocalRows = (), **_: LocalRows
    ) -> None:
        self._runs |= {itemgetter(*RUN_KEY)(row): row for row in runs}
        self._partitions |= {itemgetter(*PARTITION_KEY)(row): row for row in partitions}

    def commit_to(self, ledger: Ledger) -> None:
        ledger.record(list(self._runs.values()), list(self._partitions.values()))
