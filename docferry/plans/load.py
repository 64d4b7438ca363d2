"""Run a load: map a collection, write it by bucket, record the run and validate the result."""

import logging
import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import batched, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from docferry.functions.columns import column, alias_columns, quoted
from docferry.functions.keys import DEFAULT_BUCKETS, format_key
from docferry.ledger.states import STARTED
from docferry.ledger.store import Ledger
from docferry.operators import screening
from docferry.operators.constants import Constant, to_literal_columns
from docferry.operators.mapping import (
    DocumentMapping,
    Mapping,
    MappingError,
    require_fields,
)
from docferry.operators.ranges import RangeSplit
from docferry.operators.screening import BUCKET
from docferry.plans.journal import BUCKETS, RUN_LOG, SNAPSHOT, Journal, get_run_note
from docferry.plans.progress import watched
from docferry.plans.report import LoadReport
from docferry.reconcile.checksums import compare_sample, sample_by_key_hash
from docferry.session import run_in_parallel
from docferry.sinks.staging import Counts, StagedWrite, quarantine_table_name
from docferry.sinks.target import WriteResult, Target, WriteMode, format_write_error
from docferry.storage import Folder, get_observed_metrics, work_folder

log = logging.getLogger(__name__)

LATEST = "latest"
DUPLICATE_KEY = "duplicate key"
MAX_LOGGED_KEYS = 10
DEFAULT_WAVES = 4

# Marks a snapshot as complete and stores its schema.
_SHAPE_FILE = "_shape"


@dataclass(frozen=True)
class LoadPlan:
    """Configuration for loading a collection, identified in the ledger by ``name``.

    Attributes:
        constants: Audit columns, appended to every row in this order.
        key: The primary key. Defaults to the target's key, falling back to the first column.
        truncate: Whether to truncate the target before loading.
        order_by: The integer or timestamp field that orders rows with the same key.
        unique_keys: Whether the source enforces key uniqueness. If so, the load adds no shuffle.
        buckets: The number of hash partitions. Each is committed and resumed as a unit.
        split: Use range partitioning instead of hashing. Each partition reads only its own rows
            and is committed when it finishes. The source must enforce key uniqueness.
        buckets_per_commit: The number of partitions per wave (one Spark job); see :meth:`wave_size`
            for the default. Smaller waves lose less work when a run is interrupted.
        parallel_waves: The maximum number of concurrent waves.
        snapshot_source: Whether to snapshot the source to a work folder, for reuse by all waves
            and by a run that resumes this one after an interruption. Enabled by default when
            hash buckets are written in multiple waves.
        attempts: The maximum number of attempts per partition before it counts as failed.
        progress_every: The progress reporting interval, in rows per partition; 0 disables it.
        partition_column: The name of an audit column that holds each row's partition id.
        validate: Whether to check the row counts, and the checksums of ``sample_size`` keys.
        run_id: The run id. Defaults to the current time in epoch seconds.
        resume: The id of the run whose unfinished buckets to load, or ``"latest"``.
    """

    name: str
    mapping: Mapping = DocumentMapping()
    constants: dict[str, Constant] = field(default_factory=dict)
    key: Sequence[str] = ()
    mode: WriteMode = WriteMode.APPEND
    truncate: bool = False
    order_by: str | None = None
    unique_keys: bool = False
    buckets: int = DEFAULT_BUCKETS
    split: RangeSplit | None = None
    buckets_per_commit: int | None = None
    parallel_waves: int = 4
    snapshot_source: bool | None = None
    attempts: int = 1
    progress_every: int = 0
    partition_column: str | None = None
    validate: bool = True
    sample_size: int = 0
    run_id: int | None = None
    resume: int | str | None = None

    def __post_init__(self):
        object.__setattr__(self, "mode", WriteMode(self.mode.lower()))
        if isinstance(self.resume, str) and self.resume != LATEST:
            raise ValueError(
                f"resume takes the id of a run or '{LATEST}', not '{self.resume}'"
            )
        if self.truncate and self.resume:
            raise ValueError(
                "A resumed run cannot empty the target, which holds finished buckets"
            )
        if (
            self.buckets < 1
            or self.buckets_per_commit is not None
            and self.buckets_per_commit < 1
        ):
            raise ValueError(
                "A load needs at least one bucket, and at least one per commit"
            )
        if self.attempts < 1 or self.parallel_waves < 1:
            raise ValueError("attempts and parallel_waves must be at least 1")
        if self.split and (self.snapshot_source or not self.unique_keys):
            raise ValueError(
                "A load by ranges needs unique_keys, and takes no snapshot"
            )
        if self.progress_every < 0 or self.sample_size < 0:
            raise ValueError("progress_every and sample_size cannot be negative")

    def wave_size(self, target: Target) -> int:
        """Return the number of partitions written per Spark job.

        Defaults to one range or a quarter of the buckets, so an interrupted run keeps completed
        work. Targets that commit each bucket independently default to all buckets in one job.
        """
        if self.buckets_per_commit or self.split:
            return self.buckets_per_commit or 1
        return (
            self.buckets
            if target.commits_by_bucket
            else math.ceil(self.buckets / DEFAULT_WAVES)
        )

    def with_key(self, source: DataFrame, target: Target) -> Self:
        """Return a copy with the key resolved from the plan, else the target or first column."""
        key = self.key or target.primary_key()
        if not key:
            key = self.mapping.apply(source).columns[:1]
            log.warning("Neither the settings nor the target name a key; using %s", key)
        return replace(self, key=key)

    def screen(self, source: DataFrame, range_id: int | None = None) -> DataFrame:
        """Map the source rows, add audit columns and flag each row as valid or invalid."""
        position = _arrival_position(source, self.order_by) if self.order_by else None
        partition_cols = (
            {self.partition_column: F.lit(0)} if self.partition_column else {}
        )
        projection = self.mapping.project(source)
        audit_cols = partition_cols | to_literal_columns(self.constants)
        df = screening.screen(projection, self.key, self.buckets, position, audit_cols)
        if range_id is not None:
            df = df.withColumn(BUCKET, F.lit(range_id))
        return (
            df.withColumn(self.partition_column, F.col(BUCKET))
            if partition_cols
            else df
        )

    def settle(self, screened_df: DataFrame) -> DataFrame:
        """Deduplicate screened rows by key according to the write mode."""
        if self.unique_keys or self.mode is WriteMode.APPEND:
            return screened_df
        return screening.settle(
            screened_df, self.key, last=self.mode is WriteMode.REPLACE
        )

    def expected_rows(self, source: DataFrame) -> DataFrame:
        """Return the rows a correct load of the source produces, without audit columns."""
        valid_df = self.settle(screening.filter_valid_rows(self.screen(source)))
        return screening.drop_metadata_columns(valid_df).drop(
            *self.constants, self.partition_column or ""
        )


def run_load(
    source: DataFrame, plan: LoadPlan, target: Target, ledger: Ledger
) -> LoadReport:
    """Load all pending buckets. Failed buckets are reported and do not stop the others."""
    return LoadRun(source, plan, target, ledger).complete()


class LoadRun:
    """An active run. Construction validates the plan, prepares the target and opens the journal."""

    def __init__(
        self,
        source: DataFrame,
        plan: LoadPlan,
        target: Target,
        ledger: Ledger,
        run_log: logging.Logger = RUN_LOG,
    ):
        plan = plan.with_key(source, target)
        self._source = source
        self._plan = plan
        self._target = target
        self._spark = source.sparkSession
        self._lock = threading.Lock()
        self.key = list(plan.key)
        self.screened = plan.screen(source)
        self._schema = screening.drop_metadata_columns(self.screened).schema

        run_id = ledger.new_run_id([plan.name], plan.run_id)
        previous_run = _find_run_to_resume(ledger, plan)
        self._bounds = _range_bounds(source, plan, ledger, previous_run)
        self._partitions = len(self._bounds) + 1 if plan.split else plan.buckets
        if (
            previous_run
            and (previous_count := get_run_note(previous_run, BUCKETS))
            and int(previous_count) != self._partitions
        ):
            raise ValueError(
                f"Run {previous_run.run_id} had {previous_count} buckets, not {self._partitions}"
            )
        self.pending = ledger.pending_buckets(previous_run, self._partitions)
        target.open(self._schema, self.key, truncate=plan.truncate)
        if (
            plan.truncate
            and quarantine_table_name(target.name) in target.store.layouts()
        ):
            target.store.table(quarantine_table_name(target.name)).truncate()

        self.report = LoadReport(plan.name, run_id)
        self._written: list[str] = []
        self._journal = Journal(
            ledger,
            self.report,
            plan.mode,
            self._partitions,
            self.pending,
            previous_run.run_id if previous_run else 0,
            progress_every=plan.progress_every,
            ranges=_range_rows(plan.split, self._bounds) if plan.split else (),
            log=run_log,
        )
        self._wave_size = plan.wave_size(target)
        rescans_source = not plan.split and self._wave_size < plan.buckets
        use_snapshot = (
            rescans_source if plan.snapshot_source is None else plan.snapshot_source
        )
        if use_snapshot and self.pending:
            self._use_snapshot(previous_run)

    def complete(self) -> LoadReport:
        """Write the pending partitions, validate the result and end the run."""
        self.write(self.pending)
        if self._plan.validate:
            self.report.check_counts()
            if self._plan.sample_size and self._written:
                self.report.checksums_match = self._checksums_match()
        return self._journal.end()

    def write(self, partitions: Sequence[int]) -> None:
        """Write the given pending partitions in waves, recording each result as it finishes."""
        plan, partitions = self._plan, [
            partition for partition in partitions if partition in self.pending
        ]
        self.pending = sorted(set(self.pending).difference(partitions))
        waves = [
            partial(self._write_wave, wave)
            for wave in batched(partitions, self._wave_size)
        ]
        run_in_parallel(self._spark, *waves, at_once=plan.parallel_waves)

    def rows_of(self, partitions: Sequence[int]) -> DataFrame:
        """Return the screened rows to write for the given partitions."""
        if split := self._plan.split:
            range_dfs = [
                self._plan.screen(split.read(self._source, self._bounds, p), p)
                for p in partitions
            ]
            return reduce(DataFrame.union, range_dfs)
        return self._in_buckets(partitions)

    def publish(self, staged: StagedWrite) -> WriteResult:
        """Commit a staged write to the target."""
        return self._target.publish(staged, self._plan.mode)

    def _in_buckets(self, buckets: Sequence[int]) -> DataFrame:
        if len(buckets) == self._partitions:
            return self.screened
        return screening.filter_by_buckets(self.screened, buckets)

    def _use_snapshot(self, previous_run: Row | None) -> None:
        """Reuse an interrupted run's snapshot if its schema matches, or create a new one."""
        path = (
            get_run_note(previous_run, SNAPSHOT)
            if previous_run and previous_run.status == STARTED
            else None
        )
        schema = self.screened.schema
        schema_bytes = self.screened.schema.simpleString().encode()
        snapshot = path and Folder(self._spark, path)
        if not (
            snapshot
            and snapshot.exists(_SHAPE_FILE)
            and snapshot.read(_SHAPE_FILE) == schema_bytes
        ):
            path = work_folder(self._spark, "source")
            try:
                pending_df = self._in_buckets(self.pending)
                partition_cols = [BUCKET] if self._wave_size < self._partitions else []
                pending_df.write.partitionBy(*partition_cols).parquet(path)
            except Exception as error:
                log.warning(
                    "Each wave reads the source; no snapshot: %s",
                    format_write_error(error),
                )
                return
            Folder(self._spark, path).publish(_SHAPE_FILE, schema_bytes)
        self._journal.note(SNAPSHOT, path)
        snapshot_df = self._spark.read.schema(schema).parquet(path)
        self.screened = snapshot_df.withColumns(
            to_literal_columns(self._plan.constants)
        )

    def _write_wave(self, partitions: Sequence[int]) -> None:
        for _ in range(self._plan.attempts):
            # Don't retry partitions with duplicate keys; they would fail again.
            conflicts = self._attempt(partitions)
            partitions = [
                p
                for p in partitions
                if p in self.report.outcome.failed and p not in conflicts
            ]
            if not partitions:
                return

    def _attempt(self, partitions: Sequence[int]) -> dict[int, str]:
        """Stage the partitions in one Spark job, commit them and return any key conflicts."""
        self._journal.begin(partitions)
        try:
            conflicts = self._conflicts(partitions)
            writable_buckets = [
                bucket for bucket in partitions if bucket not in conflicts
            ]
            staged_writes = self._stage(writable_buckets) if writable_buckets else []
        except Exception as error:
            log.debug("Could not write partitions %s", partitions, exc_info=True)
            self._journal.settle(
                partitions,
                WriteResult(
                    failed=dict.fromkeys(partitions, format_write_error(error))
                ),
            )
            return {}
        logged_keys = (
            self._logged_keys(staged_writes)
            if self._journal.log.isEnabledFor(logging.INFO)
            else None
        )
        self._journal.settle(list(conflicts), WriteResult(failed=conflicts))
        commits = [
            partial(self._commit, staged, logged_keys) for staged in staged_writes
        ]
        run_in_parallel(self._spark, *commits, at_once=self._target.concurrency)
        return conflicts

    def _conflicts(self, partitions: Sequence[int]) -> dict[int, str]:
        existing_df = self._target.rows_to_check()
        unique_keys = self._plan.unique_keys
        if self._plan.mode is not WriteMode.APPEND or (
            unique_keys and existing_df is None
        ):
            return {}
        conflicts = screening.find_conflicting_buckets(
            self.rows_of(partitions), existing_df, self.key, unique=unique_keys
        )
        return {
            bucket: f"{DUPLICATE_KEY} ({example_key})"
            for bucket, example_key in conflicts.items()
        }

    def _stage(self, partitions: Sequence[int]) -> list[StagedWrite]:
        plan = self._plan
        target = self._target
        input_df = self.rows_of(partitions)
        observation = Observation()
        df = plan.settle(input_df.observe(observation, *alias_columns(rows="count(*)")))
        if (
            plan.mode is WriteMode.INSERT_IGNORE
            and (existing_df := target.rows_to_check()) is not None
        ):
            df = screening.flag_existing_keys(df, existing_df, self.key)
        progress_context = (
            watched(df, self._journal.advance)
            if plan.progress_every
            else nullcontext(df)
        )
        with progress_context as df:
            staged_writes = target.stage(df, partitions)
        # A retried Spark stage double-counts its rows, so recount if the metric doesn't match.
        total = sum((staged.total for staged in staged_writes), Counts())
        observed_count = get_observed_metrics(observation).get("rows")
        self._count_read(
            observed_count
            if observed_count == total.written + total.skipped
            else input_df.count()
        )
        return staged_writes

    def _commit(
        self, staged: StagedWrite, logged_keys: dict[int, list[str]] | None
    ) -> None:
        buckets = list(staged.buckets)
        try:
            result = self.publish(staged)
            self._written.extend(staged.accepted)
        except Exception as error:
            log.debug("Could not commit partitions %s", buckets, exc_info=True)
            result = WriteResult(
                {},
                dict.fromkeys(buckets, format_write_error(error)),
                dict(staged.buckets),
            )
            self._count_read(-staged.total.written - staged.total.skipped)
        self._journal.settle(buckets, result, logged_keys)

    def _count_read(self, row_count: int) -> None:
        with self._lock:
            self.report.rows_read += row_count

    def _staged_keys(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [self.screened.schema[name] for name in (*self.key, BUCKET)]
        )
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _logged_keys(
        self, staged_writes: Sequence[StagedWrite]
    ) -> dict[int, list[str]]:
        """Return the first ``MAX_LOGGED_KEYS`` keys per staged partition, sorted as strings."""
        if not (
            paths := [path for staged in staged_writes for path in staged.accepted]
        ):
            return {}
        keys_df = self._staged_keys(paths).select(
            BUCKET, format_key(self.key).alias("text")
        )
        row_number = F.row_number().over(Window.partitionBy(BUCKET).orderBy("text"))
        first_keys_df = keys_df.withColumn("place", row_number).filter(
            F.col("place") <= MAX_LOGGED_KEYS
        )
        return dict(
            first_keys_df.groupBy(BUCKET)
            .agg(F.sort_array(F.collect_list("text")))
            .collect()
        )

    def _checksums_match(self) -> bool:
        """Recompute a sample of the written rows from the source and compare with the target."""
        written_keys_df = self._staged_keys(self._written).drop(BUCKET)
        sample_keys_df = sample_by_key_hash(
            written_keys_df, self.key, self._plan.sample_size
        )
        sample_df = screening.filter_valid_rows(self.screened).join(
            sample_keys_df, self.key, "left_semi"
        )
        columns = [
            quoted(name)
            for name in self._schema.names
            if name != self._plan.partition_column
        ]
        expected_df = self._plan.settle(sample_df).select(*columns)
        return compare_sample(
            expected_df, self._target.lookup(sample_keys_df).select(*columns), self.key
        ).passed


def _arrival_position(source: DataFrame, order_by: str) -> Column:
    """Convert the ``order_by`` field to a bigint for ordering rows with the same key."""
    require_fields([order_by], source.columns)
    data_type = source.schema[order_by].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column(order_by))
    if not isinstance(data_type, IntegralType):
        raise MappingError(
            f"Rows are ordered by an integer or a timestamp; {order_by} is neither"
        )
    return column(order_by).cast("bigint")


def _find_run_to_resume(ledger: Ledger, plan: LoadPlan) -> Row | None:
    if not plan.resume:
        return None
    run = ledger.find_run(plan.name, None if plan.resume == LATEST else plan.resume)
    if run is None:
        log.warning(
            "Table %s has no run '%s'; loading all partitions", plan.name, plan.resume
        )
    return run


def _range_bounds(
    source: DataFrame, plan: LoadPlan, ledger: Ledger, previous_run: Row | None
) -> list[str]:
    """Return the range partition boundaries of the resumed run, or compute new ones."""
    if previous_run is None:
        return plan.split.bounds(source) if plan.split else []
    split_by, bounds = ledger.range_bounds(previous_run) or (None, [])
    if split_by != (plan.split and plan.split.key_name):
        raise ValueError(
            f"Run {previous_run.run_id} was split by {split_by or 'hash'}, unlike this"
        )
    return bounds


def _range_rows(split: RangeSplit, bounds: Sequence[str]) -> list[dict]:
    return [
        {
            "partition_id": partition_id,
            "split_by": split.key_name,
            "above": lower,
            "up_to": upper,
        }
        for partition_id, (lower, upper) in enumerate(pairwise([None, *bounds, None]))
    ]
