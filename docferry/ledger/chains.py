"""Trace chains of resumed runs back to the root run of each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.ledger.resume import RESUMED_RUN, with_successor
from docferry.ledger.states import PARTITION_KEY, PASS, RUN_KEY
from docferry.operators.joins import skew_safe_join, broadcast_if_small, with_group_size
from docferry.storage import materialize_with_metric

LOAD_KEY = ["table_name", "root_run_id"]
# Each pass multiplies the resolved length of every chain by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def roots(runs: DataFrame) -> DataFrame:
    """Return (table_name, run_id, root_run_id, depth) for each run, for chains of any length.

    Uses pointer jumping: each run tracks its furthest known ancestor and extends its path with
    the one already resolved for that ancestor's parent. The number of passes is logarithmic in
    the longest chain, and each pass is materialized to truncate the lineage. A run whose parent
    is not in the ledger is a root.
    """
    pointers = runs.select(
        *RUN_KEY, *alias_columns(root_run_id="run_id", depth="0", next_id=RESUMED_RUN)
    )
    unresolved = True
    while unresolved:
        ancestors = broadcast_if_small(
            pointers.selectExpr(
                "table_name",
                "run_id AS wanted",
                "struct(root_run_id, depth, next_id) AS ancestor",
            )
        )
        for _ in range(JUMPS_PER_PASS):
            pointers = _jump_to_ancestors(pointers, ancestors)
        pointers, unresolved = materialize_with_metric(
            pointers, "chains", "count(next_id)"
        )
    return pointers.drop("next_id")


def _jump_to_ancestors(pointers: DataFrame, ancestors: DataFrame) -> DataFrame:
    has_ancestor = "next_id IS NOT NULL AND ancestor IS NOT NULL"
    # Resolved runs join on their own id to avoid skew from null join keys.
    return (
        pointers.withColumn("wanted", F.coalesce("next_id", "run_id"))
        .join(ancestors, ["table_name", "wanted"], "left")
        .selectExpr(
            *RUN_KEY,
            f"IF({has_ancestor}, ancestor.root_run_id, root_run_id) AS root_run_id",
            f"IF({has_ancestor}, depth + 1 + ancestor.depth, depth) AS depth",
            f"IF({has_ancestor}, ancestor.next_id, NULL) AS next_id",
        )
    )


def resolve_resume_chains(runs: DataFrame) -> DataFrame:
    """Return each run's root, depth and chain size, with ``is_last`` set if it was never resumed."""
    chains = with_group_size(roots(runs), "chain_runs", LOAD_KEY, spread="run_id")
    return chains.join(with_successor(runs), RUN_KEY).select(
        *RUN_KEY,
        "root_run_id",
        "depth",
        "chain_runs",
        *alias_columns(is_last="resumed_by IS NULL"),
    )


def chain_coverage(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Count each load's partitions that passed zero, one or multiple times across its runs."""
    run_roots = roots(runs).drop("depth")
    attempts = partitions.select(
        *PARTITION_KEY, *alias_columns(passed=f"status = '{PASS}'")
    )
    pass_counts = (
        skew_safe_join(attempts, run_roots, RUN_KEY)
        .groupBy(*LOAD_KEY, "token_min", "partition_id")
        .agg(*alias_columns(passes="count_if(passed)"))
    )
    return (
        pass_counts.unionByName(run_roots, allowMissingColumns=True)
        .groupBy(*LOAD_KEY)
        .agg(
            *alias_columns(
                runs="count(run_id)",
                partition_count="count(passes)",
                never_passed="count_if(passes = 0)",
                passed_once="count_if(passes = 1)",
                passed_again="count_if(passes > 1)",
                complete="nvl(min(passes) > 0, false)",
            )
        )
    )
