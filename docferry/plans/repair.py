"""Repair a table that has drifted from its source."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.operators.constants import Constant, to_literal_columns
from docferry.plans.report import LoadFailed
from docferry.reconcile.checksums import compare_bucket_checksums
from docferry.reconcile.rows import diff_rows
from docferry.sinks.table_store import DELETED, Change, Table
from docferry.sinks.target import require_compatible_schema
from docferry.storage import get_observed_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """Counts of the rows affected by a repair."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def repair(
    source: DataFrame, table: Table, constants: Mapping[str, Constant] | None = None
) -> RepairReport:
    """Insert, update and delete rows so that ``table`` matches the mapped ``source``.

    Only the differing rows are written, with the audit ``constants``, in a single commit.
    Raises :class:`LoadFailed` if any bucket checksum still differs afterwards.
    """
    key = list(table.layout.key)
    audit_cols = to_literal_columns(constants or {})
    require_compatible_schema(
        table.name, table.layout, source.withColumns(audit_cols).schema, key
    )
    observation = Observation()
    metrics = alias_columns(
        inserted="count_if(outcome = 'missing')",
        updated="count_if(outcome = 'changed')",
        deleted="count_if(outcome = 'extra')",
    )
    patch_df = (
        diff_rows(source, table.read(), key)
        .observe(observation, *metrics)
        .withColumns(audit_cols | {DELETED: F.expr("outcome = 'extra'")})
        .drop("outcome", "changed_columns")
    )
    staged = table.store.stage(patch_df)
    report = RepairReport(**get_observed_metrics(observation))
    if report != RepairReport():
        table.store.commit(Change(table.name, patch=[staged]))
    log.info("Repaired table %s: %s", table.name, report)

    mismatches = (
        compare_bucket_checksums(source, table.read(), key)
        .filter("NOT matches")
        .collect()
    )
    if mismatches:
        buckets = sorted(row.bucket for row in mismatches)
        raise LoadFailed(
            f"Buckets {buckets} of table {table.name} still differ after the repair"
        )
    return report
