"""Fault injection: deliberately fail or interrupt a load to verify that no data is lost."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from docferry.ledger.store import Ledger
from docferry.operators.ordering import with_row_number
from docferry.operators.screening import BUCKET
from docferry.plans.journal import RUN_LOG
from docferry.plans.load import LoadPlan, LoadRun
from docferry.sinks.staging import StagedWrite
from docferry.sinks.target import WriteResult, Target


class SimulatedCrash(BaseException):
    """Simulates a process crash, which a run can neither catch nor record."""


class FaultInjectionRun(LoadRun):
    """A run that injects failures after rows are staged but before they are committed.

    ``failures`` maps each partition to the number of attempts that fail, each after writing half
    of its rows. A process crash is simulated while writing the ``stopped`` partition.
    """

    def __init__(
        self,
        source: DataFrame,
        plan: LoadPlan,
        target: Target,
        ledger: Ledger,
        run_log: logging.Logger = RUN_LOG,
        *,
        failures: Mapping[int, int],
        stopped: int | None = None,
    ):
        super().__init__(source, plan, target, ledger, run_log)
        self._failures = Counter(failures)
        self._stopped = stopped

    def rows_of(self, buckets: Sequence[int]) -> DataFrame:
        df = super().rows_of(buckets)
        if not any(self._failures[bucket] > 0 for bucket in buckets):
            return df
        numbered_df = with_row_number(df, "_place", [BUCKET], self.key)
        return numbered_df.filter(numbered_df["_place"] <= df.count() // 2).drop(
            "_place"
        )

    def publish(self, staged: StagedWrite) -> WriteResult:
        if self._stopped in staged.buckets:
            raise SimulatedCrash
        if failing_buckets := [
            bucket for bucket in staged.buckets if self._failures[bucket] > 0
        ]:
            self._failures.subtract(failing_buckets)
            raise OSError("the drill broke off the write")
        return super().publish(staged)


def run_interrupted_load(
    source: DataFrame,
    plan: LoadPlan,
    target: Target,
    ledger: Ledger,
    *,
    completed: Sequence[int],
    stopped: int,
    failing: int | None = None,
) -> None:
    """Commit the ``completed`` partitions, fail ``failing`` if given, then crash on ``stopped``."""
    failures = {} if failing is None else {failing: plan.attempts}
    run = FaultInjectionRun(
        source, plan, target, ledger, failures=failures, stopped=stopped
    )
    run.write(completed)
    run.report.require_success()
    run.write(list(failures))
    with suppress(SimulatedCrash):
        run.write([stopped])
