"""Find pending partitions and start new runs to resume them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.ledger.states import (
    HAS_BEGUN,
    IS_PENDING,
    NOT_STARTED,
    PARTITION_KEY,
    RUN_KEY,
    RUN_TYPE,
    STARTED,
)
from docferry.ledger.store import Ledger
from docferry.operators.joins import skew_safe_join
from docferry.storage import materialize

# SQL expression for the id of the run being resumed. Only lower ids are valid, to prevent cycles.
RESUMED_RUN = "IF(prev_run_id != 0 AND prev_run_id < run_id, prev_run_id, NULL)"


def with_successor(runs: DataFrame) -> DataFrame:
    """Return each run's key, ``begun`` flag and the first run that resumed it (``resumed_by``)."""
    run_states = runs.select(*RUN_KEY, *alias_columns(begun=HAS_BEGUN))
    successors = runs.select(
        "table_name", *alias_columns(run_id=RESUMED_RUN, resumed_by="run_id")
    )
    return (
        run_states.unionByName(successors, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(*alias_columns(begun="max(begun)", resumed_by="min(resumed_by)"))
        .filter("begun IS NOT NULL")
    )


def pending_partitions(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the pending partitions of each run that has started, with its successor run."""
    started_runs = with_successor(runs).filter("begun").drop("begun")
    pending = partitions.filter(IS_PENDING).select(
        *PARTITION_KEY, "token_max", "status", "run_info"
    )
    return skew_safe_join(pending, started_runs, RUN_KEY)


def start_resume_runs(ledger: Ledger, now: datetime, run_id: int | None = None) -> int:
    """Start a run for each table whose latest run has pending partitions, and return the run id.

    The new runs share one id, which defaults to the highest id in the ledger plus one. The runs
    and their partitions are written in a single commit.
    """
    runs = ledger.runs.read()
    partitions = ledger.partitions.read()
    if run_id is None:
        run_ids = runs.select("run_id").union(partitions.select("run_id"))
        run_id = run_ids.selectExpr("nvl(max(run_id), 0) + 1").first()[0]
    latest_runs = (
        runs.groupBy("table_name")
        .agg(*alias_columns(run_id="max(run_id)", begun=f"max_by({HAS_BEGUN}, run_id)"))
        .filter("begun")
    )
    pending = skew_safe_join(
        partitions.filter(IS_PENDING), latest_runs, RUN_KEY, "left_semi"
    )
    new_partitions = materialize(
        pending.select(*PARTITION_KEY, "token_max"), "pending"
    ).withColumns(
        {
            "prev_run_id": F.col("run_id"),
            "run_id": F.expr(f"{run_id}L"),
            "start_time": F.lit(now),
        }
    )
    new_runs = new_partitions.select(
        *RUN_KEY,
        "prev_run_id",
        "start_time",
        *alias_columns(run_type=F.lit(RUN_TYPE), status=F.lit(STARTED)),
    )
    ledger.add_runs(
        new_runs.distinct(), new_partitions.withColumn("status", F.lit(NOT_STARTED))
    )
    return run_id
