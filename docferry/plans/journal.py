"""Record a run's status and progress in the ledger and the log.

The log messages are parsed by :mod:`docferry.logs`.
"""

import logging
import re
import threading
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Row

from docferry.ledger.states import (
    ENDED,
    FAIL,
    FAILED,
    NOT_STARTED,
    PASS,
    RUN_TYPE,
    STARTED,
)
from docferry.ledger.store import Ledger, LedgerBatch
from docferry.logs.lines import COPY_COMPLETED, INSERT_COMPLETED
from docferry.plans.report import LoadReport
from docferry.sinks.staging import Counts
from docferry.sinks.target import WriteResult, WriteMode

RUN_LOG = logging.getLogger(__name__)

# Labels of the ``run_info`` entries needed to resume a run.
BUCKETS, SNAPSHOT = "Buckets", "Snapshot"


def get_run_note(run: Row, label: str) -> str | None:
    """Return the value recorded under ``label`` in a run's ``run_info``, if any."""
    match = re.search(rf"(?m)^  {label}: (.+)$", run.run_info or "")
    return match and match[1]


class Journal:
    """Tracks one run. Creating it starts the run and registers ``pending`` buckets as not started.

    If ``progress_every`` is set, each start, result and progress update is also stored as a status
    report. ``ranges`` holds the partition bounds when partitioning by key range. A journal can be
    used from multiple threads.
    """

    def __init__(
        self,
        ledger: Ledger | LedgerBatch,
        report: LoadReport,
        mode: WriteMode,
        buckets: int,
        pending: Sequence[int],
        prev_run_id: int = 0,
        *,
        progress_every: int = 0,
        ranges: Sequence[Mapping[str, object]] = (),
        log: logging.Logger = RUN_LOG,
    ):
        self.report, self.log = report, log
        self._ledger, self._every = ledger, progress_every
        self._inserts = mode is WriteMode.INSERT_IGNORE
        self._key = {"table_name": report.table_name, "run_id": report.run_id}
        self._lock = threading.Lock()
        self._started: dict[int, datetime] = {}
        self._written: dict[int, int] = {}
        self._run = self._key | {
            "run_type": RUN_TYPE,
            "prev_run_id": prev_run_id,
            "start_time": report.started_at,
            "run_info": f"  {BUCKETS}: {buckets}\n",
            "status": STARTED,
        }
        partitions = [self._partition(bucket, NOT_STARTED) for bucket in pending]
        ledger.record(
            [self._run], partitions, ranges=[self._key | bounds for bounds in ranges]
        )
        message = "Initialized run %d for table %s with %d partitions"
        log.info(message, report.run_id, report.table_name, len(pending))

    def note(self, label: str, value: str) -> None:
        """Append a labeled value to the run's ``run_info`` and write it to the ledger."""
        self._run["run_info"] += f"  {label}: {value}\n"
        self._ledger.record([self._run])

    def begin(self, buckets: Sequence[int]) -> None:
        """Record the start of a write attempt for the given buckets."""
        with self._lock:
            for bucket in buckets:
                self._started[bucket], self._written[bucket] = datetime.now(UTC), 0
                self.report.outcome.failed.pop(bucket, None)
                self.log.info("Partition %d: Starting execution", bucket)
            self._mark([self._partition(bucket, STARTED) for bucket in buckets])

    def advance(self, rows_written: Mapping[int, int]) -> None:
        """Report each multiple of ``progress_every`` newly reached by the running attempts."""
        with self._lock:
            interval, reports = self._every, []
            for bucket, row_count in sorted(rows_written.items()):
                thresholds = range(
                    (self._written[bucket] // interval + 1) * interval,
                    row_count + 1,
                    interval,
                )
                reports += [
                    self._partition(bucket, STARTED, f"rows_written={n}")
                    for n in thresholds
                ]
                self._written[bucket] = row_count
            if reports:
                self._record(reports=reports)

    def settle(
        self,
        buckets: Sequence[int],
        result: WriteResult,
        sample_keys: Mapping[int, list[str]] | None = None,
    ) -> None:
        """Record each bucket's write result; buckets missing from ``result`` had no rows.

        ``sample_keys`` holds a few keys per bucket, logged to help detect overlapping partitions.
        """
        with self._lock:
            partitions = []
            for bucket in buckets:
                if bucket in result.failed:
                    rolled_back = result.undone.get(
                        bucket, Counts(self._written.get(bucket, 0))
                    )
                    partitions.append(
                        self._failed(bucket, result.failed[bucket], rolled_back)
                    )
                    continue
                partitions.append(
                    self._passed(bucket, result.passed.get(bucket, Counts()))
                )
                if sample_keys is not None:
                    sample = sample_keys.get(bucket, [])
                    message = "Partition %d sample PKs (first %d): %s"
                    self.log.info(message, bucket, len(sample), ", ".join(sample))
            self._mark(partitions)

    def end(self) -> LoadReport:
        """End the run and record its summary, marking it failed if any bucket or check failed."""
        report, now = self.report, datetime.now(UTC)
        report.elapsed_seconds = int((now - report.started_at).total_seconds())
        summary = report.summary()
        final_state = {
            "end_time": now,
            "run_info": summary + self._run["run_info"],
            "status": FAILED if report.problems else ENDED,
        }
        self._ledger.record([self._run | final_state])
        self.log.info(
            "Ended run %d for table %s%s", report.run_id, report.table_name, summary
        )
        if failed := report.outcome.failed:
            self.log.error(
                "Migration failed: %d partitions were not loaded", len(failed)
            )
        elif report.problems:
            self.log.error("Migration failed: %s", "; ".join(report.problems))
        return report

    def _passed(self, bucket: int, counts: Counts) -> dict:
        self.report.outcome.passed[bucket] = counts
        if self._inserts:
            processed = counts.written + counts.duplicates
            self.log.info(
                INSERT_COMPLETED, bucket, processed, counts.written, counts.duplicates
            )
        else:
            self.log.info(COPY_COMPLETED, bucket, counts.written, counts.skipped)
        mode = "INSERT" if self._inserts else "COPY"
        return self._partition(bucket, PASS, f"{_format_counters(counts)},mode={mode}")

    def _failed(self, bucket: int, error: str, rolled_back: Counts) -> dict:
        self.report.outcome.failed[bucket] = error
        self.log.error("Error executing partition %d: %s", bucket, error)
        return self._partition(
            bucket, FAIL, f"error={error},{_format_counters(rolled_back)}"
        )

    def _partition(self, bucket: int, status: str, run_info: str | None = None) -> dict:
        partition_fields = dict.fromkeys(
            ("token_min", "token_max", "partition_id"), bucket
        )
        start_time = self._started.get(bucket, self.report.started_at)
        state = {"status": status, "start_time": start_time, "run_info": run_info}
        return self._key | partition_fields | state

    def _mark(self, partitions: list[dict]) -> None:
        if partitions:
            self._record(
                partitions=partitions, reports=partitions if self._every else ()
            )

    def _record(self, **records: Sequence[dict]) -> None:
        # A lost status update only makes a resumed run reprocess the bucket, so it is not fatal.
        try:
            self._ledger.record(**records)
        except Exception:
            self.log.warning(
                "Could not record the state of some partitions", exc_info=True
            )


def _format_counters(counts: Counts) -> str:
    return f"rows_written={counts.written},rows_skipped={counts.skipped}"
