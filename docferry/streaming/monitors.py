"""Live metrics for running loads.

These metrics accept arbitrarily late data, so a streaming aggregation could never evict its state.
A monitor stores its state in a table instead: each batch appends partial aggregates, which can be
merged in any order. The cost per batch scales with the batch size rather than the full history.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docferry.functions.columns import alias_columns, evaluate_once
from docferry.functions.matching import extract_number, number_after_last
from docferry.functions.times import period_start
from docferry.ledger.states import FAIL, PARTITION_KEY, PASS, RUN_KEY, STARTED
from docferry.logs import lines as messages
from docferry.sinks.table_store import Change, Layout, TableStore
from docferry.streaming.commits import commit_batches

MINUTE, HOUR = 60, 3600
# Once this many partial aggregates are stored, compact the recent ones to keep reads cheap.
MERGE_EVERY = 24


@dataclass(frozen=True)
class Monitor:
    """An incremental aggregation whose state is stored in a table.

    ``measure`` maps each row to a partial state, ``merge`` holds the SQL aggregates that combine
    states per ``key``, and ``present`` computes the final metrics from the merged states.
    """

    name: str
    measure: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    merge: Mapping[str, str]
    present: Callable[[DataFrame], DataFrame]

    def watch(
        self, stream_df: DataFrame, store: TableStore, merge_every: int = MERGE_EVERY
    ) -> DataStreamWriter:
        """Build a stream writer that updates the monitor's state table after each batch."""
        state_df = self.measure(stream_df)
        table = store.table(self.name)
        store.create({self.name: Layout.of(self._merged(state_df).schema)})

        def stage_changes(batch_df: DataFrame, _: int) -> list[Change]:
            stored_paths = table.layout.paths
            if len(stored_paths) < merge_every:
                return [Change(self.name, add=[store.stage(self._merged(batch_df))])]
            recent_paths = table.recent(stored_paths)
            recent_df = batch_df.sparkSession.read.schema(table.layout.schema).parquet(
                *recent_paths
            )
            merged_df = self._merged(batch_df.unionByName(recent_df))
            return [Change(self.name, add=[store.stage(merged_df)], drop=recent_paths)]

        return commit_batches(state_df, store, self.name, stage_changes)

    def read(self, store: TableStore) -> DataFrame:
        """Return the metrics as of the last committed batch. The stream need not be running."""
        return self.present(self._merged(store.table(self.name).read()))

    def _merged(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(*self.key).agg(*alias_columns(**self.merge))


def _to_sequence_bitmaps(feed: DataFrame) -> DataFrame:
    """Encode each row as one bit in a bitmap of 64 sequence numbers, making redelivery idempotent.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and uses far less state.
    """
    bitmask_sql = "shiftleft(1L, int(feed_seq & 63))"
    return feed.select(
        *alias_columns(
            hour_start=period_start(F.col("read_at"), HOUR),
            block="shiftright(feed_seq, 6)",
            read_bits=bitmask_sql,
            skipped_bits=f"IF(_id IS NULL, {bitmask_sql}, 0)",
            last_seq="feed_seq",
        )
    )


def _hourly_counters(blocks: DataFrame) -> DataFrame:
    rows_written_sql = "sum(bit_count(read_bits & ~skipped_bits))"
    return blocks.groupBy("hour_start").agg(
        *alias_columns(
            rows_read="sum(bit_count(read_bits))",
            rows_skipped="sum(bit_count(skipped_bits))",
            rows_written=rows_written_sql,
            rows_per_sec=f"IF(hour_start IS NULL, NULL, {rows_written_sql} / {HOUR})",
            last_seq="max(last_seq)",
        )
    )


# Counts rows read, skipped and written per hour from a feed of (feed_seq, read_at, _id).
LOAD_COUNTERS = Monitor(
    "load_counters",
    _to_sequence_bitmaps,
    ["hour_start", "block"],
    {
        "read_bits": "bit_or(read_bits)",
        "skipped_bits": "bit_or(skipped_bits)",
        "last_seq": "max(last_seq)",
    },
    _hourly_counters,
)


def _select_partition_statuses(reports: DataFrame) -> DataFrame:
    rows_written = number_after_last(F.col("run_info"), "rows_written=")
    return reports.filter("status IS NOT NULL").select(
        *PARTITION_KEY,
        "status",
        rows_written.alias("rows_written"),
        "update_seq",
        "reported_at",
    )


def _aggregate_run_progress(partitions: DataFrame) -> DataFrame:
    is_started_or_passed = f"status IN ('{STARTED}', '{PASS}')"
    return partitions.groupBy(*RUN_KEY).agg(
        *alias_columns(
            partition_count="count(*)",
            running=f"count_if(status = '{STARTED}')",
            passed=f"count_if(status = '{PASS}')",
            failed=f"count_if(status = '{FAIL}')",
            rows_written=f"nvl(sum(rows_written) FILTER (WHERE {is_started_or_passed}), 0)",
            last_reported_at="max(reported_at)",
        )
    )


# Tracks each run's partition counts by status and rows written so far, from worker status reports.
RUN_PROGRESS = Monitor(
    "run_progress",
    _select_partition_statuses,
    PARTITION_KEY,
    {
        "status": "max_by(status, update_seq)",
        "rows_written": "max_by(rows_written, update_seq)",
        "update_seq": "max(update_seq)",
        "reported_at": "max(reported_at)",
    },
    _aggregate_run_progress,
)

_LINE_COUNT_COLUMNS = ("line_count", "error_lines", "completions", "rows_loaded")


def _extract_line_counts(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    counts = alias_columns(
        line_count="1L",
        error_lines=messages.is_error(text).cast("bigint"),
        completions=text.rlike(messages.COMPLETION).cast("bigint"),
        rows_loaded=F.zeroifnull(extract_number(text, messages.COMPLETION, 3)),
    )
    return (
        lines.withColumn(
            "minute_start",
            evaluate_once(period_start(messages.parse_log_timestamp(text), MINUTE)),
        )
        .filter("minute_start IS NOT NULL")
        .select("log_file", "minute_start", *counts)
    )


def _add_alert_flag(minutes: DataFrame) -> DataFrame:
    return minutes.withColumn("alert", F.col("error_lines") > messages.ERROR_LIMIT)


# Counts errors and completions per log file and minute, alerting above the error threshold.
LOG_HEALTH = Monitor(
    "log_health",
    _extract_line_counts,
    ["log_file", "minute_start"],
    {name: f"sum({name})" for name in _LINE_COUNT_COLUMNS},
    _add_alert_flag,
)
