"""Metrics and validation results for a load run."""

import logging
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime

from docferry.ledger.states import SUMMARY_TEMPLATE
from docferry.sinks.staging import Counts
from docferry.sinks.target import WriteResult

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when a run leaves buckets unloaded or fails validation."""


@dataclass
class LoadReport:
    """The results of a run. The two validation fields are ``None`` if their checks were skipped."""

    table_name: str
    run_id: int
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    outcome: WriteResult = field(default_factory=WriteResult)
    rows_read: int = 0
    elapsed_seconds: int = 0
    counts_match: bool | None = None
    checksums_match: bool | None = None

    @property
    def counts(self) -> Counts:
        """Total row counts across committed buckets."""
        return sum(self.outcome.passed.values(), Counts())

    @property
    def rows_per_sec(self) -> float:
        return (
            self.counts.written / self.elapsed_seconds if self.elapsed_seconds else 0.0
        )

    @property
    def problems(self) -> list[str]:
        """Error messages for failed buckets and failed validation checks."""
        buckets_by_error = defaultdict(list)
        for bucket, error in self.outcome.failed.items():
            buckets_by_error[error].append(bucket)
        messages = [
            f"partitions {buckets}: {error}"
            for error, buckets in buckets_by_error.items()
        ]
        return messages + [
            f"{name} differ" for name, passed in self._checks.items() if not passed
        ]

    @property
    def _checks(self) -> dict[str, bool]:
        checks = {
            "row counts": self.counts_match,
            "sampled checksums": self.checksums_match,
        }
        return {name: passed for name, passed in checks.items() if passed is not None}

    def check_counts(self) -> None:
        """Validate that the rows written equal the rows read minus the rows skipped."""
        counts = self.counts
        count_diff = counts.written - (self.rows_read - counts.skipped)
        self.counts_match = count_diff == 0
        if count_diff:
            log.warning(
                "Row count mismatch for table %s: %d rows %s",
                self.table_name,
                abs(count_diff),
                (
                    "too many (duplicates or retries)"
                    if count_diff > 0
                    else "too few (write failures)"
                ),
            )

    def require_success(self) -> "LoadReport":
        """Raise :class:`LoadFailed` if any bucket or validation check failed."""
        if problems := self.problems:
            raise LoadFailed(
                f"Run {self.run_id} of {self.table_name}: {'; '.join(problems)}"
            )
        return self

    def summary(self) -> str:
        """Format the metrics and validation results for the ledger and the log."""
        counts = self.counts
        skip_counts = {"duplicate": counts.duplicates, **counts.set_aside}
        skip_lines = "".join(
            f"  Skipped as {reason}: {count}\n"
            for reason, count in skip_counts.items()
            if count
        )
        metrics = (
            self.rows_read,
            counts.written,
            counts.skipped,
            len(self.outcome.passed),
            len(self.outcome.failed),
            self.elapsed_seconds,
            self.rows_per_sec,
        )
        validation_lines = "".join(
            f"  Validation: {name} {'match' if passed else 'differ'}\n"
            for name, passed in self._checks.items()
        )
        return SUMMARY_TEMPLATE % metrics + skip_lines + validation_lines
