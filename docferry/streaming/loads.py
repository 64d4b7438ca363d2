"""Streaming loads that update tables incrementally.

Each micro-batch writes only its own rows and never rewrites the whole table. Its accepted rows,
quarantined rows and counters are committed atomically.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docferry.operators import screening
from docferry.plans.collections import (
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    TABLE_PREFIX,
    screen_documents,
)
from docferry.plans.load import LoadPlan
from docferry.sinks.staging import StagedWrite, stage, stage_tables
from docferry.sinks.table_store import Change, Layout, Table, TableStore
from docferry.sinks.target import WriteMode, require_compatible_schema
from docferry.streaming.commits import commit_batches

# Audit table with one row of counters per batch and target table.
BATCH_LOG = "batches"
BATCH_LOG_SCHEMA = (
    "table_name string, batch_id long, written long, duplicates long, set_aside long"
)
STREAMED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, line_no bigint"
# Sequence column that stores each row's source position in replace (upsert) mode.
SEQUENCE = "source_position"


def stream_load(
    source_df: DataFrame, plan: LoadPlan, table: Table, copy_of: str | None = None
) -> DataStreamWriter:
    """Load a stream using the plan's mapping, constants, key, ordering and write mode.

    In replace mode, the latest row per key by ``order_by`` is kept, regardless of arrival order.
    In insert-ignore mode, the first row to arrive is kept. If the table does not exist, it is
    initialized from the data at ``copy_of``, when given.
    """
    if plan.mode is WriteMode.APPEND or not plan.key or not plan.order_by:
        raise ValueError(
            "A stream needs a key, order_by, and the mode replace or insert_ignore"
        )
    is_upsert = plan.mode is WriteMode.REPLACE
    screened_df = plan.screen(source_df)
    if is_upsert:
        screened_df = screened_df.withColumn(SEQUENCE, screened_df[screening.POSITION])
    schema = screening.drop_metadata_columns(screened_df).schema
    layout = Layout.of(
        schema, plan.key, sequence=SEQUENCE if is_upsert else None, copy_of=copy_of
    )
    if (
        copy_of
        and is_upsert
        and SEQUENCE not in source_df.sparkSession.read.parquet(copy_of).columns
    ):
        layout = replace(layout, unsequenced=[copy_of])
    table.store.create({table.name: layout})
    require_compatible_schema(table.name, table.layout, schema, plan.key)

    def stage_changes(batch_df: DataFrame, batch_id: int) -> Iterator[Change]:
        deduplicated_df = screening.settle(batch_df, plan.key, last=is_upsert)
        if is_upsert:
            staged = stage(table.store, deduplicated_df)
            yield Change(table.name, patch=staged.accepted)
        else:
            staged = stage(
                table.store,
                screening.flag_existing_keys(deduplicated_df, table.read(), plan.key),
            )
            yield Change(table.name, add=staged.accepted)
        yield from _stage_audit_changes(table.store, {table.name: staged}, batch_id)

    return commit_batches(screened_df, table.store, table.name, stage_changes)


def stream_documents(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert export lines into one table per collection, keeping the highest line number per ID."""
    layout = Layout.of(STREAMED_DOCUMENT_SCHEMA, ["id"], sequence="line_no")

    def stage_changes(batch_df: DataFrame, batch_id: int) -> Iterator[Change]:
        deduplicated_df = screening.settle(batch_df, DOCUMENT_KEY, last=True)
        staged_by_collection = stage_tables(store, deduplicated_df, "coll_name")
        staged_by_table = {
            TABLE_PREFIX + name: staged for name, staged in staged_by_collection.items()
        }
        for name, staged in staged_by_table.items():
            yield Change(name, patch=staged.accepted, create=layout)
        yield from _stage_audit_changes(store, staged_by_table, batch_id)

    return commit_batches(
        screen_documents(lines, ["line_no"]), store, "collections", stage_changes
    )


def _stage_audit_changes(
    store: TableStore, staged_by_table: Mapping[str, StagedWrite], batch_id: int
) -> Iterator[Change]:
    layout = Layout.of(BATCH_LOG_SCHEMA)
    audit_rows = []
    for name, staged in staged_by_table.items():
        yield staged.quarantine(name)
        total = staged.total
        counts = (total.written, total.duplicates, total.set_aside.total())
        audit_rows.append(dict(zip(layout.schema.names, (name, batch_id, *counts))))
    yield Change(
        BATCH_LOG, add=[store.stage_local(audit_rows, layout.schema)], create=layout
    )
