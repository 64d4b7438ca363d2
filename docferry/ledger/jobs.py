"""Built-in jobs that report on the ledger in a data directory or run maintenance on a copy."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from docferry.ledger import chains, durations, reports, resume, updates
from docferry.ledger.states import RUN_KEY
from docferry.ledger.store import Ledger
from docferry.operators.joins import skew_safe_join
from docferry.sources.tables import read_table, table_path
from docferry.storage import work_folder

# Fixed defaults for the job time and training cutoff keep results reproducible.
JOB_TIME = datetime(2025, 7, 15, tzinfo=UTC)
LEARN_BEFORE = datetime(2025, 6, 1, tzinfo=UTC)


def _read_ledger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ledger_runs"), read_table(
        spark, data_dir, "ledger_details"
    )


def _copy_ledger(spark: SparkSession, data_dir: str, work_dir: str | None) -> Ledger:
    source_paths = table_path(data_dir, "ledger_runs"), table_path(
        data_dir, "ledger_details"
    )
    return Ledger(
        spark, f"{work_dir or work_folder(spark, 'upkeep')}/ledger", *source_paths
    )


def validate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ended run from its recorded counters, without querying the source or target."""
    return reports.count_validation(*_read_ledger_tables(spark, data_dir))


def ledger_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's partition counts by status, rows written, duration and throughput."""
    return reports.run_report(*_read_ledger_tables(spark, data_dir))


def ledger_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew per run, to distinguish an uneven split from a slow database."""
    return reports.partition_balance(read_table(spark, data_dir, "ledger_details"))


def ledger_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's failed partitions by cause, with the number of rows rolled back."""
    return reports.failures_by_cause(read_table(spark, data_dir, "ledger_details"))


def ledger_pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's pending partitions and the run that resumed them, if any."""
    return resume.pending_partitions(*_read_ledger_tables(spark, data_dir))


def ledger_resume_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to the root of its resume chain."""
    return chains.resolve_resume_chains(read_table(spark, data_dir, "ledger_runs"))


def ledger_chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether every partition passed, and how often, across each load's resume chain."""
    return chains.chain_coverage(*_read_ledger_tables(spark, data_dir))


def ledger_stalled_partitions(
    spark: SparkSession,
    data_dir: str,
    timeout_seconds: int = updates.NETWORK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Find running partitions with no status report within the network timeout."""
    status_reports = read_table(spark, data_dir, "ledger_updates")
    return updates.stalled_partitions(status_reports, timeout_seconds)


def learn_run_duration(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Fit a duration model on load size and write mode, and predict durations for later runs."""
    return durations.backtest(*_read_ledger_tables(spark, data_dir), learn_before)


def ledger_apply_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge worker status reports into a copy of the ledger and return its partitions."""
    ledger = _copy_ledger(spark, data_dir, work_dir)
    updates.apply_reports(ledger, read_table(spark, data_dir, "ledger_updates"))
    return ledger.partitions.read()


def ledger_end_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Mark finished but still open runs as ended in a copy of the ledger, and return them."""
    ledger = _copy_ledger(spark, data_dir, work_dir)
    ended = updates.end_finished_runs(
        ledger, read_table(spark, data_dir, "ledger_updates"), now
    )
    metric_columns = ("partitions_completed", "rows_written", "rows_skipped")
    return ended.select(*RUN_KEY, "status", "end_time", *metric_columns)


def ledger_start_resume_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Start a resume run per unfinished table in a ledger copy, and return the new partitions."""
    ledger = _copy_ledger(spark, data_dir, work_dir)
    is_new = f"run_id = {resume.start_resume_runs(ledger, now)}"
    partitions = ledger.partitions.read().filter(is_new).drop("start_time", "run_info")
    runs = ledger.runs.read().filter(is_new)
    return skew_safe_join(
        partitions,
        runs.selectExpr(*RUN_KEY, "prev_run_id", "run_type", "status AS run_status"),
        RUN_KEY,
    )
