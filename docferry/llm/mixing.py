"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns
from docferry.llm.columns import uniform_draw
from docferry.operators.joins import skew_safe_join
from docferry.storage import materialize

# Higher rates are split into parts spread across tasks; a sum of Poisson draws is still Poisson.
MAX_PART_RATE = 16
# Upper bound on a Poisson draw at MAX_PART_RATE, to within double precision.
_MAX_PART_COUNT = 64
_PARTITION_CHARS = 128 << 20


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return (source, size, share, rate), where rate is the expected copies per document.

    A source's size is its character count plus one per document. Its share of the mix is
    proportional to its entry in ``weights``, or 0 if it has none; entries with no documents are
    ignored. Without weights, shares are proportional to ``size ** (1 / temperature)``, which
    upsamples small sources. The mix is ``epochs`` times the corpus size. Null is treated as a
    regular source.
    """
    values = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    sizes = docs.groupBy(column(source_col).cast("string").alias("source"))
    sizes = sizes.agg(
        F.sum(F.coalesce(F.length(column(text_col)), F.lit(0)) + 1).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        ]
        weight = F.coalesce(*weight_exprs, F.lit(0.0))
    weighted = materialize(sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return weighted.select("source", "size", *alias_columns(share=share, rate=rate))


def poisson_quantile(prob: Column, rate: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``prob``, for rates <= MAX_PART_RATE."""

    def step(state: Column, count: Column) -> Column:
        pmf = state["mass"] * rate / count
        next_state = F.struct(
            *alias_columns(count=count, mass=pmf, left=state["left"] - pmf)
        )
        return F.when(state["left"] >= 0, next_state).otherwise(state)

    initial = F.struct(
        *alias_columns(count=F.lit(0), mass=F.exp(-rate), left=prob - F.exp(-rate))
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_PART_COUNT)), initial, step)[
        "count"
    ]


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    numbered: bool = True,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document by a Poisson draw at its source's rate, then shuffle the result.

    ``rates`` comes from :func:`repetition_rates`. If ``numbered``, two columns are added: copy_id
    distinguishes copies of a document, and shuffle_key is the sort key within and across
    partitions. Counts and order are derived from hashes of the seed, key and text, so reruns and
    task retries are deterministic. Keys and texts may be null; duplicate rows get the same draws.

    The output is shuffled once on a uniform hash, so a dominant source causes no partition skew.
    """
    total_size, max_rate = rates.agg(
        F.sum(F.col("size") * F.col("rate")), F.max("rate")
    ).first()
    doc_hash = F.xxhash64(F.lit(seed), column(key_col), column(text_col))
    extra_cols = ["copy_id", "shuffle_key"] if numbered else []
    packed = docs.drop(*extra_cols).select(
        *alias_columns(
            doc=F.struct("*"),
            source=column(source_col).cast("string"),
            identity=doc_hash,
        )
    )
    joined = skew_safe_join(
        packed, rates.select("source", "rate").filter("rate > 0"), ["source"]
    )
    joined = joined.withColumn("parts", F.ceil(F.col("rate") / MAX_PART_RATE))
    parts = joined.filter("parts = 1").withColumn("part", F.lit(0).cast("long"))
    if (max_rate or 0) > MAX_PART_RATE:
        exploded = joined.filter("parts > 1").selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        )
        parts = parts.union(exploded.repartition("identity", "part"))

    num_copies = poisson_quantile(
        uniform_draw("identity", "part"), F.col("rate") / F.col("parts")
    )
    copy_indices = F.slice(F.sequence(F.lit(0), F.lit(_MAX_PART_COUNT)), 1, num_copies)
    copies = (
        parts.select("doc", "identity", "part", F.explode(copy_indices).alias("number"))
        .withColumn("copy_id", F.col("part") * _MAX_PART_COUNT + F.col("number"))
        .select(
            "doc", "copy_id", F.xxhash64("copy_id", "identity").alias("shuffle_key")
        )
    )
    # Keys are uniformly distributed, so range partitioning needs no sampling pass.
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions, math.ceil((total_size or 0) / _PARTITION_CHARS)
    )
    partition_id = F.least(
        (F.col("shuffle_key") / 2.0**64 + 0.5) * num_partitions,
        F.lit(num_partitions - 1),
    )
    partitioned = copies.repartitionById(num_partitions, partition_id.cast("int"))
    return partitioned.sortWithinPartitions("shuffle_key").select("doc.*", *extra_cols)
