"""Sharded corpus storage, with resharding that minimises data movement.

Rows are hash-partitioned into blocks by text, so identical texts are co-located. Each shard stores
its blocks in a few segments (directories of Parquet files), which are listed in a manifest.
Resharding plans block transfers by minimum-cost flow and rewrites only the segments that lose a
block. The new manifest references unchanged segments in place, so the old shards stay readable.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.columns import column, alias_columns
from docferry.llm.columns import temp_column_name
from docferry.llm.transfers import Block, plan_transfers
from docferry.operators.joins import skew_safe_join
from docferry.storage import Folder, create_local_df, materialize

MANIFEST = "shards.json"
# Number of pieces to split a block into when it fits in no shard, e.g. a huge group of duplicates.
PIECES = 1024

_SLOT_RANGES = 4096


@dataclass(frozen=True)
class ShardSet:
    """A sharded dataset. ``segments`` maps each segment path to its shard ID."""

    spark: SparkSession
    schema: StructType
    segments: dict[str, int]
    moved_bytes: int = 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardSet":
        manifest = json.loads(Folder(spark, path).read(MANIFEST))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            manifest["segments"],
            manifest["moved"],
        )

    def read(self, *expressions: str) -> DataFrame:
        """Read the document columns, or SQL expressions over them, plus size, shard and slot.

        A slot is a zero-based row number within a shard, ordered by key hash to randomise the row
        order. Slots are computed per hash bucket to avoid processing a whole shard in one task.
        """
        df = self._stored().withColumn("range", F.pmod("lot", _SLOT_RANGES))
        counts_df = df.groupBy("shard", "range").agg(*alias_columns(rows="count(*)"))
        offset = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("range")
        ) - F.col("rows")
        offsets_df = materialize(
            counts_df.select("shard", "range", offset.alias("first")), "slots"
        )
        if expressions:
            projection = F.struct(*map(F.expr, expressions)).alias("doc")
            metadata_col = temp_column_name()
            df = df.select(
                "doc.*", F.struct(*df.drop("doc").columns).alias(metadata_col)
            )
            df = df.select(projection, f"{metadata_col}.*")
        bucket_window = Window.partitionBy("shard", "range").orderBy(
            "lot", "block", "size"
        )
        slot = F.col("first") + F.row_number().over(bucket_window) - 1
        joined_df = skew_safe_join(df, offsets_df, ["shard", "range"])
        return joined_df.select("doc.*", "size", "shard", slot.alias("slot"))

    def _stored(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*self.segments)

    def _with_written(self, df: DataFrame, path: str) -> "ShardSet":
        """Write additional segments to a new directory and publish the manifest there."""
        folder = Folder(self.spark, path)
        output_df = df.select(*self.schema.names, F.col("segment").alias("part"))
        output_df.write.option("compression", "zstd").partitionBy("part").parquet(
            folder.path
        )
        partitions = [name for name in folder.names() if name.startswith("part=")]
        new_segments = {
            f"{folder.path}/{name}": int(name.rpartition("s")[2])
            for name in sorted(partitions)
        }
        result = replace(self, segments=self.segments | new_segments)
        manifest = {"schema": self.schema.jsonValue(), "segments": result.segments}
        folder.publish(
            MANIFEST, json.dumps({**manifest, "moved": self.moved_bytes}).encode()
        )
        return result


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    blocks_per_shard: int = 512,
    segments_per_shard: int = 8,
) -> ShardSet:
    """Write documents to a new directory, hash-partitioned into shards by text.

    A row's size is the UTF-8 byte length of its text plus one. Null texts, null keys and duplicate
    rows are preserved. Input columns named size, shard or slot are replaced by those added on read.
    """
    if min(num_shards, blocks_per_shard, segments_per_shard) < 1:
        raise ValueError("There must be at least one shard, block and segment")
    storage_cols = alias_columns(
        doc=F.struct(*map(column, docs.drop("size", "shard", "slot").columns)),
        size=F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long") + 1,
        lot=F.xxhash64(column(key)),
        block=F.pmod(F.xxhash64(column(text)), num_shards * blocks_per_shard),
    )
    df = docs.select(*storage_cols).withColumn(
        "shard", (F.col("block") % num_shards).cast("int")
    )
    segment_index = F.expr(f"block DIV {num_shards} % {segments_per_shard}")
    df = df.withColumn("segment", _segment_name(segment_index, F.col("shard")))
    empty_shard_set = ShardSet(docs.sparkSession, df.schema, {})
    return empty_shard_set._with_written(df.hint("rebalance", "segment"), path)


def reshard(
    source: ShardSet,
    path: str,
    capacities: int | Sequence[float],
    cost: Callable[[int, int], int] = lambda old_shard, new_shard: 1,
) -> ShardSet:
    """Rebalance shards by byte size, given a count of equal shards or their relative capacities.

    ``cost`` returns the integer cost of moving one byte between two shards and is uniform by
    default. Shards are filled as close to capacity as whole blocks allow. Identical texts stay in
    the same shard unless their block is larger than a shard. Only block sizes are collected to the
    driver, and the number of blocks is fixed when the shards are first written.
    """
    weights = [1] * capacities if isinstance(capacities, int) else list(capacities)
    if not weights or min(weights) < 0 or not sum(weights) > 0:
        raise ValueError("Capacities must not be negative, and one must be positive")
    stored_df, piece = source._stored(), F.lit(0)
    blocks = _collect_block_sizes(stored_df, piece)
    total_bytes = sum(block.size for block in blocks)
    target_sizes = [
        math.ceil(total_bytes * weight / sum(weights)) for weight in weights
    ]
    if oversized := [block.block for block in blocks if block.size > max(target_sizes)]:
        piece = F.when(F.col("block").isin(oversized), F.pmod("lot", PIECES)).otherwise(
            0
        )
        blocks = _collect_block_sizes(stored_df, piece)

    moves = plan_transfers(blocks, target_sizes, cost)
    affected_names = {block.segment for block in moves}
    affected = {
        p: shard
        for p, shard in source.segments.items()
        if p.rpartition("=")[2] in affected_names
    }
    plan_df = create_local_df(
        source.spark,
        [{**block._asdict(), "destination": shard} for block, shard in moves.items()],
        "segment string, block long, piece long, destination int",
    )
    df = (
        replace(source, segments=affected)
        ._stored()
        .withColumn("piece", piece.cast("long"))
    )
    df = skew_safe_join(df, plan_df, ["segment", "block", "piece"], "left")
    df = df.withColumn("shard", F.coalesce("destination", "shard"))
    df = df.withColumn(
        "segment", _segment_name(F.hex(F.xxhash64("segment")), F.col("shard"))
    )
    unchanged = {p: shard for p, shard in source.segments.items() if p not in affected}
    moved_bytes = sum(block.size for block in moves)
    return replace(source, segments=unchanged, moved_bytes=moved_bytes)._with_written(
        df, path
    )


def _segment_name(prefix: Column, shard: Column) -> Column:
    return F.concat_ws("s", prefix.cast("string"), shard.cast("string"))


def _collect_block_sizes(df: DataFrame, piece: Column) -> list[Block]:
    sizes_df = df.groupBy("shard", "segment", "block", piece.alias("piece")).agg(
        F.sum("size")
    )
    return [Block(*row) for row in sizes_df.collect()]
