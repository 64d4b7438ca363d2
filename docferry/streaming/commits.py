"""Exactly-once commits of streaming micro-batches to a table store."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docferry.sinks.table_store import Change, TableStore


def commit_batches(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    stage_changes: Callable[[DataFrame, int], Iterable[Change]],
) -> DataStreamWriter:
    """Build a stream writer that commits ``stage_changes(batch_df, batch_id)`` for each batch.

    Set a trigger and call ``start()``. A restarted stream resumes from its checkpoint in the
    store's directory. The batch ID is committed atomically with the changes, so an already
    committed batch is skipped if Spark replays it after a crash.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_batch(stream_name, batch_id):
            store.commit(
                *stage_changes(batch_df, batch_id), batch={stream_name: batch_id}
            )

    checkpoint_path = f"{store.path}/checkpoints/{stream_name}"
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )
