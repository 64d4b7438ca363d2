"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docferry.storage import Folder, work_folder

DEFAULT_NUM_BATCHES = 3


def assign_shuffled_batch(*columns: str, batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Assign batch numbers by hash, distributing rows evenly so they often arrive out of order."""
    return F.pmod(F.xxhash64(*columns), batches)


def assign_ordered_batch(
    df: DataFrame, order_by: str, batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign batch numbers that increase with ``order_by``, giving batches of similar size."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_by, quantiles, 100 * batches)).first()[0] or []
    )
    return sum(
        ((F.col(order_by) > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


def replay_batches(
    df: DataFrame,
    batch_col: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay ``df`` in batches of Parquet files through the query defined by ``build_writer``.

    The query is started for each batch and stops once it has caught up, like a scheduled hourly
    job. Every batch after the first is therefore read after a restart from the checkpoint.
    """
    spark = df.sparkSession
    folder = Folder(spark, work_folder(spark, "replay"))
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
        f"{folder.path}/waiting"
    )
    folder.make("arrived")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    writer = build_writer(reader.parquet(f"{folder.path}/arrived")).trigger(
        availableNow=True
    )
    batch_dirs = [name for name in folder.names("waiting") if name.startswith("batch=")]
    for name in sorted(batch_dirs, key=lambda name: (len(name), name)):
        folder.rename(f"waiting/{name}", f"arrived/{name}")
        writer.start().awaitTermination()
