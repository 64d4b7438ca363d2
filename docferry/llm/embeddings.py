"""Near-duplicate detection for embedding vectors using an exact epsilon grid order join.

Distinct vectors are sorted by their grid cell on the top principal axes and split into blocks.
Intervals of that sequence are then joined recursively: in Spark from the full sequence down to
blocks, and within a task from blocks down to short runs. Each level prunes interval pairs whose
bounding boxes are too far apart to contain a match. The savings depend on how much variance the top
axes explain; pruning helps little when vectors are spread evenly over many dimensions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from docferry.functions.columns import column, alias_columns
from docferry.llm.batches import tree_aggregate, map_batches, iter_slices
from docferry.llm.components import connected_components
from docferry.llm.grid import BlockJoin, Grid, l2_normalize
from docferry.operators.joins import skew_safe_join
from docferry.operators.ordering import with_row_number
from docferry.storage import materialize, materialize_with_metric

# PCA uses at most this many leading dimensions. Similarity is always computed on the full vectors.
MAX_AXIS_LENGTH = 2048
# Each interval consists of 2 ** _LEVEL_BITS intervals of the level below.
_LEVEL_BITS = 4
_MIN_BLOCK_ROWS = 2048
# Spark reads thousands of rows from a file per batch, so keep few of these large rows in each file.
_BLOCKS_PER_FILE = 8


def near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    *,
    axes: int = 16,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the integer ``id_col``, n_links, component_id and kept for each input row.

    Two vectors match if their double-precision cosine similarity is at least ``min_cosine``.
    n_links counts the other rows that match directly, component_id is the minimum id in the
    connected component, and kept flags the rows with that id. Duplicate rows match each other.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. A row with a null id has no matches and no
    component, and is kept. Other columns are ignored.

    A task holds two blocks of at most ``block_values`` values. Identical vectors are deduplicated
    before the join, and each block pair emits at most one row per vector, so duplicate groups are
    never expanded into pairs.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    hashed = _with_digest(df, id_col, vector_col)
    grouped = hashed.filter("digest IS NOT NULL").groupBy("digest")
    grouped = grouped.agg(
        *alias_columns(id="min(id)", copies="count(*)", vector="any_value(vector)")
    )
    grouped = grouped.withColumn("length", F.size("vector"))
    deduped, max_dim = materialize_with_metric(grouped, "vectors", "max(length)")
    grid = Grid(
        _principal_axes(deduped, min(max(max_dim, 1), MAX_AXIS_LENGTH), axes),
        min_cosine,
    )
    blocks, max_block_id = _build_sorted_blocks(deduped, grid, block_values)
    matches = materialize(
        _join_blocks(blocks, _candidate_block_pairs(blocks, max_block_id, grid), grid),
        "found",
    )

    degrees = matches.groupBy("id").agg(*alias_columns(degree="sum(degree)"))
    components = (
        deduped.join(degrees, "id", "left")
        .join(connected_components(matches.select("id", "root")), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(degree, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    return skew_safe_join(
        hashed.select("id", "digest"), components, ["digest"], "left"
    ).select(
        F.col("id").alias(id_col),
        *alias_columns(
            n_links="coalesce(links, 0)",
            component_id="coalesce(component, id)",
            kept="coalesce(component = id, true)",
        ),
    )


def _with_digest(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector, digest), with a null digest if the id is null or the vector invalid."""
    element_type = getattr(
        df.select(column(vector_col)).schema[0].dataType, "elementType", None
    )
    vector = column(vector_col).cast(
        "array<float>" if element_type == FloatType() else "array<double>"
    )
    is_valid = """id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < CAST('Infinity' AS DOUBLE))"""
    digest = "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low)"
    keyed = df.select(*alias_columns(id=column(id_col).cast("long"), vector=vector))
    return keyed.withColumn("digest", F.expr(f"IF({is_valid}, {digest}, NULL)"))


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield groups of rows with the same vector dimension, along with their unit vectors."""
    for row_slice in iter_slices(batch["vector"]):
        dims = batch["vector"][row_slice].value_lengths().to_numpy()
        for dim in np.unique(dims):
            group = batch[row_slice].filter(dims == dim)
            yield group, l2_normalize(
                group["vector"].flatten().to_numpy().reshape(-1, dim)
            )


def _principal_axes(df: DataFrame, dim: int, num_axes: int) -> np.ndarray:
    """Compute the top principal axes (PCA) from the moments of all unit vectors."""

    def update_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, unit_vectors in _group_by_dimension(batch):
            augmented = np.column_stack(
                [np.ones(len(unit_vectors)), unit_vectors[:, :dim]]
            )
            width = augmented.shape[1]
            acc.reshape(dim + 1, -1)[:width, :width] += augmented.T @ augmented

    moments = tree_aggregate(
        df.select("vector"), (dim + 1) ** 2, np.float64, update_moments
    )
    moments = moments.reshape(dim + 1, -1) / max(moments[0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes].copy()


def _bounding_box(grid: Grid, low_col: str, high_col: str) -> list[Column]:
    axes = range(grid.axes.shape[1])
    return alias_columns(
        low=f"array({', '.join(f'min({low_col}[{axis}])' for axis in axes)})",
        high=f"array({', '.join(f'max({high_col}[{axis}])' for axis in axes)})",
    )


def _build_sorted_blocks(
    df: DataFrame, grid: Grid, block_values: int
) -> tuple[DataFrame, int]:
    """Return numbered blocks in grid order for each vector dimension, and the maximum block id."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            for group, unit_vectors in _group_by_dimension(batch):
                coords = grid.coordinates(unit_vectors)
                input_cols = dict(zip(group.column_names, group.columns))
                yield {
                    **input_cols,
                    "point": coords.tolist(),
                    "cell": grid.cells(coords),
                }

    # A block is shuffled once per candidate pair, so use the largest size that keeps all tasks busy.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_vectors, num_values = df.selectExpr("count(*)", "nvl(sum(length), 0)").first()
    target_rows = max(
        num_vectors // math.isqrt(3 * num_partitions) + 1, _MIN_BLOCK_ROWS
    )
    rows_per_block = f"greatest(least({block_values} DIV length, {target_rows}), 1)"
    members = df.drop("digest")
    schema = f"{members.schema.toDDL()}, point array<double>, cell binary"
    projected = map_batches(members, schema, assign_cells)
    blocks = (
        with_row_number(projected, "place", ["length"], ["cell", "id"])
        .withColumn("block", F.expr(f"(place - 1) DIV {rows_per_block}"))
        .repartition(
            max(num_partitions, num_values // (_BLOCKS_PER_FILE * block_values)),
            "length",
            "block",
        )
        .groupBy("length", "block")
        .agg(
            *alias_columns(members="collect_list(struct(id, copies, vector))"),
            *_bounding_box(grid, "point", "point"),
        )
    )
    return materialize_with_metric(blocks, "blocks", "max(block)")


def _candidate_block_pairs(
    blocks: DataFrame, max_block_id: int, grid: Grid
) -> DataFrame:
    """Return the block pairs (length, one, other) left after bounding-box pruning at each level."""
    fan_out = 1 << _LEVEL_BITS
    squared_gaps = (
        f"pow(greatest(one_low[{axis}] - other_high[{axis}],"
        f" other_low[{axis}] - one_high[{axis}], 0), 2)"
        for axis in range(grid.axes.shape[1])
    )
    within_epsilon = F.expr(" + ".join(squared_gaps)) <= grid.squared_epsilon
    pairs = blocks.filter("block = 0").selectExpr(
        "length", "block AS one", "block AS other"
    )
    for shift in reversed(range(0, max_block_id.bit_length(), _LEVEL_BITS)):
        intervals = blocks.groupBy("length", F.shiftright("block", shift))
        intervals = intervals.agg(*_bounding_box(grid, "low", "high"))
        for side in ("one", "other"):
            first_child = F.col(side) * fan_out
            boxes = intervals.toDF("length", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + fan_out - 1))
            )
            pairs = skew_safe_join(pairs, boxes, ["length", side])
        pairs = (
            pairs.filter("one <= other")
            .filter(within_epsilon)
            .select("length", "one", "other")
        )
        pairs = materialize(pairs, "intervals")
    return pairs


def _join_blocks(blocks: DataFrame, pairs: DataFrame, grid: Grid) -> DataFrame:
    """Return (id, degree, root) for each vector with a match within a block pair."""
    for side in ("one", "other"):
        members = blocks.select(
            "length", *alias_columns(**{side: "block", f"{side}_members": "members"})
        )
        pairs = pairs.join(members, ["length", side])
    pair_members = pairs.selectExpr(
        "one_members", "IF(one = other, NULL, other_members)"
    )
    return map_batches(
        pair_members,
        "id long, degree long, root long",
        partial(_link_block_pairs, grid),
    )


def _link_block_pairs(
    grid: Grid, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    for batch in batches:
        for pair in zip(*batch.columns):
            blocks = [side.values for side in pair if side.is_valid]
            members = pa.concat_arrays(blocks)
            ids = members.field("id").to_numpy()
            vectors = [
                b.field("vector").flatten().to_numpy().reshape(len(b), -1)
                for b in blocks
            ]
            result = BlockJoin(grid, *vectors).run(members.field("copies").to_numpy())
            has_match = result.degrees > 0
            yield {
                "id": ids[has_match],
                "degree": result.degrees[has_match],
                "root": ids[result.roots[has_match]],
            }
