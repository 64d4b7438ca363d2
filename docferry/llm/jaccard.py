"""An exact Jaccard similarity join on word shingles, computed as a blocked sparse matrix product.

Let A have one row per document and one column per shingle. The product of A and its transpose
holds the overlap of every pair. Only the parts that can reach the threshold are computed:

1. Prefix filtering: columns are ordered by ascending frequency. Similar rows must overlap in their
   prefixes, whose length depends on the row's size, so only prefix entries are shuffled. Identical
   rows are deduplicated.
2. Blocking: rows with too few prefix matches among rows of compatible size are pruned. The rest are
   assigned to blocks of bounded size, so that likely matches share a block.
3. Self-join: each block is multiplied with itself, which connects nearly all duplicate clusters.
4. Cross-block probing: each row probes every other block that, given the size bounds and prefix
   overlap, may still hold a match from another component. A huge duplicate cluster therefore takes
   linear work, a phrase shared by chance shuffles no text, and no connection is missed.

Shingles are identified by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from docferry.functions.columns import column, alias_columns
from docferry.llm.arrays import lengths_to_offsets, parent_indices, ranges
from docferry.llm.batches import (
    tree_aggregate,
    map_batches,
    iter_slices,
    with_computed_columns,
)
from docferry.llm.columns import sanitize_text
from docferry.llm.components import connected_components
from docferry.llm.incidence import Similarity, count_partners, multiply_blocks
from docferry.llm.sieve import listed_rows, unlisted_rows
from docferry.operators.dedupe import deduplicate_by_key
from docferry.operators.joins import skew_safe_join, broadcast_if_small
from docferry.storage import materialize, materialize_with_metric

# A column whose estimated count is this far above the median is hot and never sent to a single task.
HOT_COLUMN = 500
# When sizing blocks, this many shingles count as one additional row.
_ENTRIES_PER_ROW = 512
# Prefix extension: a fixed number of extra columns per row, plus one per this many shingles.
_SPARE, _SHINGLES_PER_SPARE = 3, 64
_PROFILE_SCHEMA = "size long, digest binary, leading array<long>, cool int"


def similar_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    block_rows: int = 1024,
    counter_bits: int = 22,
) -> DataFrame:
    """Cluster similar texts, returning the integer ``key``, n_shingles and component_id per row.

    Each text becomes a set of distinct ``width``-word shingles after ASCII lowercasing; a shorter
    text is a single shingle. Two texts are linked if their Jaccard similarity is at least
    ``threshold``, and component_id is the lowest key in the connected component.

    A text that is null or has no words has an empty set and matches nothing. A row with a null key
    matches nothing and has a null component_id. Each key must identify one text; duplicate rows
    get the same result. Other columns are ignored.

    ``count_links`` adds n_links, the number of other directly linked rows, including duplicates.
    Pairs are not materialized, but blocks that are already connected must be multiplied too, so
    the cost becomes quadratic in the number of distinct near-duplicates in a cluster.

    ``block_rows`` and ``counter_bits`` only affect performance. Columns are ordered using
    ``2 ** counter_bits`` frequency counters computed over all texts and sent to every task.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        *alias_columns(id=column(key).cast("long"), text=sanitize_text(text))
    )
    profile_fn = partial(
        _profile_texts,
        similarity,
        *_estimate_column_counts(texts, similarity, counter_bits),
    )
    profiles = with_computed_columns(
        texts, F.col("text"), _PROFILE_SCHEMA, profile_fn
    ).drop("text")
    profiles = materialize(
        profiles.withColumn("row", F.monotonically_increasing_id()), "profiles"
    )
    shingle_sets = materialize(_with_representative(profiles), "sets")
    redundant_rows = materialize(
        shingle_sets.filter("NOT row <=> first_row").select("row"), "surplus"
    )
    distinct_profiles = unlisted_rows(profiles, redundant_rows, "row")

    candidates = materialize(
        _filter_candidates(distinct_profiles, similarity), "candidates"
    )
    assignments = materialize(
        _deal_into_blocks(_explode_prefix_entries(candidates, similarity), block_rows),
        "homes",
    )
    members = materialize(listed_rows(texts, assignments, "id").distinct(), "members")
    leaders = materialize(
        assignments.selectExpr("leader AS id", "block").distinct(), "leaders"
    )
    edges = _multiply_blocks(
        _partition_by_block(members, members, leaders), similarity, with_itself=True
    )
    components = connected_components(edges)
    probes = _open_visits(candidates, assignments, components, similarity)
    probes, n_probes = materialize_with_metric(probes, "visits", "count(*)")
    if n_probes:
        target_members = listed_rows(
            members, probes.select("block").distinct(), "block", "left_semi"
        )
        edges = _multiply_blocks(
            _partition_by_block(members, target_members, probes),
            similarity,
            with_itself=False,
        )
        components = connected_components(components.union(edges))

    component_lookup = components.toDF("first_id", "component")
    keyed_sets = shingle_sets.withColumn("first_id", F.coalesce("first_id", "id"))
    result = skew_safe_join(keyed_sets, component_lookup, ["first_id"], "left")
    output_cols = alias_columns(
        n_shingles="size", component_id="nvl2(id, nvl(component, first_id), NULL)"
    )
    if count_links:
        link_counts = _count_links(shingle_sets, candidates, members, similarity)
        result = skew_safe_join(result, link_counts, ["first_id"], "left")
        output_cols += alias_columns(n_links="nvl2(id, nvl(links, 0), 0)")
    return result.select(F.col("id").alias(key), *output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the row with the lowest key in each component found by :func:`similar_texts`.

    All rows with a null key are kept, as is one row per key whose text has no words. Columns are
    unchanged.
    """
    clusters = similar_texts(docs, key, text, width, threshold).toDF(
        "id", "size", "component"
    )
    key_stats = clusters.dropna().groupBy("id")
    key_stats = key_stats.agg(
        *alias_columns(rows="count(*)", first="bool_or(id = component)")
    )
    duplicate_keys, n_repeated = materialize_with_metric(
        key_stats.filter("rows > 1 OR NOT first"), "copies", "count_if(first)"
    )
    unique_docs = unlisted_rows(docs, duplicate_keys.select("id").toDF(key), key)
    if not n_repeated:
        return unique_docs
    repeated_docs = listed_rows(
        docs, duplicate_keys.filter("first").select("id").toDF(key), key, "left_semi"
    )
    return unique_docs.unionByName(
        deduplicate_by_key(repeated_docs, [key], F.to_json(F.struct("*")))
    )


def _counter_indices(columns: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return (columns >> np.uint64(32)).astype(np.int64) & (len(counters) - 1)


def _estimate_column_counts(
    texts: DataFrame, similarity: Similarity, bits: int
) -> tuple[np.ndarray, float]:
    """Return hashed counters that upper-bound each column's count, and the hot-column threshold."""

    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_slice in iter_slices(batch["text"]):
            columns, _ = similarity.shingles(batch["text"][row_slice])
            np.add.at(counters, _counter_indices(columns, counters), 1)

    counters = tree_aggregate(
        texts.select("text"), 1 << bits, np.int64, update_counters
    )
    counters = counters.clip(max=np.iinfo(np.int32).max).astype(np.int32)
    return counters, np.median(counters) + HOT_COLUMN


def _profile_texts(
    similarity: Similarity, counters: np.ndarray, hot_from: float, texts: pa.Array
) -> dict[str, object]:
    """Compute the size, digest and prefix (``leading``) of each text's shingle set.

    The first ``cool`` prefix columns are not hot. A similar set lacks at most size - least_overlap
    of the columns. The prefix is extended past that bound, so similar sets must share at least as
    many prefix columns as the smaller set's extension, which rarely happens by chance.
    """
    columns, sizes = similarity.shingles(texts)
    offsets = lengths_to_offsets(sizes)
    min_overlap = similarity.least_overlap(sizes)
    counts = counters[_counter_indices(columns, counters)]
    rarest_first = np.argsort(
        parent_indices(sizes).astype(np.int64) << 32 | counts, kind="stable"
    )
    prefix_lengths = np.minimum(
        sizes, sizes - min_overlap + _SPARE + sizes // _SHINGLES_PER_SPARE
    )
    prefix_idx = rarest_first[ranges(offsets[:-1], prefix_lengths)]
    n_non_hot = np.bincount(
        parent_indices(prefix_lengths)[counts[prefix_idx] < hot_from],
        minlength=len(sizes),
    )
    return {
        "size": sizes,
        "digest": [xxh3_128_digest(row) for row in np.split(columns, offsets[1:-1])],
        "leading": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths), columns[prefix_idx].view(np.int64)
        ),
        "cool": n_non_hot.astype(np.int32),
    }


def _with_representative(profiles: DataFrame) -> DataFrame:
    """Map each row to the representative of all rows with the same shingle set.

    Returns (row, id, size, first_row, first_id). The last two are null if the set is empty or
    occurs only with null ids.
    """
    rows = profiles.select("digest", "row", "id", "size")
    representatives = rows.filter("id IS NOT NULL AND size > 0").groupBy("digest")
    representatives = representatives.agg(*alias_columns(first="min(struct(id, row))"))
    return skew_safe_join(rows, representatives, ["digest"], "left").selectExpr(
        "row", "id", "size", "first.row AS first_row", "first.id AS first_id"
    )


def _filter_candidates(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep rows that share enough prefix columns with other rows of compatible size.

    Returns (id, size, leading, cool). Hot columns are assumed to match without being checked.
    """
    num, denom = similarity.threshold.as_integer_ratio()
    size_window = "OVER (PARTITION BY shingle ORDER BY size)"
    has_match = f"""lag(size) {size_window} * {denom} >= size * {num}
        OR size * {denom} >= lead(size) {size_window} * {num}"""
    non_hot = profiles.selectExpr(
        "id", "size", "explode(slice(leading, 1, cool)) AS shingle"
    )
    match_counts = non_hot.selectExpr(
        "id", "size", f"int({has_match}) AS meetings"
    ).union(profiles.selectExpr("id", "size", "size(leading) - cool"))
    min_overlap = f"((size * {num} + {denom - 1}) DIV {denom})"
    candidates = (
        match_counts.filter("meetings > 0")
        .groupBy("id", "size")
        .agg(*alias_columns(meetings="sum(meetings)"))
        .filter(
            f"meetings >= least({min_overlap}, {_SPARE} + {min_overlap} DIV {_SHINGLES_PER_SPARE})"
        )
    )
    candidate_ids = materialize(candidates.select("id"), "sociable")
    return listed_rows(
        profiles.select("id", "size", "leading", "cool"),
        candidate_ids,
        "id",
        "left_semi",
    )


def _explode_prefix_entries(
    candidates: DataFrame, similarity: Similarity, *, spare: bool = False
) -> DataFrame:
    """Explode ``leading`` into the (place, shingle, reach) entries where a match can first overlap.

    ``reach`` is the maximum size of a row that can still match while lacking all earlier columns.
    With ``spare``, later entries in non-hot columns are kept too.
    """
    num, denom = similarity.threshold.as_integer_ratio()
    in_min_prefix = f"reach * {denom} >= size * {num}"
    return (
        candidates.selectExpr(
            "* EXCEPT (leading)", "posexplode(leading) AS (place, shingle)"
        )
        .withColumn("reach", F.expr(f"(size - place) * {num + denom} DIV {num} - size"))
        .filter(f"{in_min_prefix} OR place < cool" if spare else in_min_prefix)
    )


def _with_column_totals(entries: DataFrame) -> DataFrame:
    """Add each shingle's row count as ``rows`` and its minimum (place, id) as ``best``.

    Non-hot shingles have few rows, so a window handles them in one shuffle. Hot shingles are
    aggregated and joined back to avoid skew.
    """
    shingle_window = """OVER (PARTITION BY shingle ORDER BY place, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    first_entry = f"struct(first(place) {shingle_window} AS place, first(id) {shingle_window} AS id)"
    non_hot = entries.filter("place < cool")
    hot = entries.filter("place >= cool")
    non_hot = non_hot.select(
        "*", *alias_columns(rows=f"count(*) {shingle_window}", best=first_entry)
    )
    hot_totals = hot.groupBy("shingle").agg(
        *alias_columns(rows="count(*)", best="min(struct(place, id))")
    )
    return non_hot.unionByName(skew_safe_join(hot, hot_totals, ["shingle"]))


def _deal_into_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Group rows by leader and hash each group into enough blocks, returning (id, leader, block).

    A row's leader is the most representative row of its most frequent prefix column: the one with
    the fewest rarer shingles. In a cluster of near-duplicates, that is the original document.
    """
    row_leaders = (
        _with_column_totals(entries)
        .filter("rows > 1")
        .groupBy("id")
        .agg(
            *alias_columns(size="max(size)", leader="min(struct(-rows, best)).best.id")
        )
    )
    row_leaders = materialize(row_leaders, "followers")
    n_blocks = f"ceil(sum(1 + size / {_ENTRIES_PER_ROW}) / {block_rows})"
    block_counts = row_leaders.groupBy("leader").agg(*alias_columns(blocks=n_blocks))
    return skew_safe_join(row_leaders, block_counts, ["leader"]).select(
        "id",
        "leader",
        *alias_columns(block="xxhash64(leader, pmod(xxhash64(id), blocks))"),
    )


def _cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose shingle spans multiple blocks and components; add its ``largest`` component."""
    spans = "min(block) < max(block) AND min(component) < max(component)"
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(*alias_columns(spans=spans))
        .filter("spans")
        .select("shingle")
    )
    entries = materialize(
        listed_rows(entries, materialize(shared_shingles, "mixed"), "shingle"),
        "entries",
    )
    largest_components = (
        entries.groupBy("shingle", "component")
        .agg(*alias_columns(rows="count(*)"))
        .groupBy("shingle")
        .agg(*alias_columns(largest="max(struct(rows, component)).component"))
    )
    return materialize(
        skew_safe_join(entries, largest_components, ["shingle"]), "entries"
    )


def _open_visits(
    candidates: DataFrame,
    assignments: DataFrame,
    components: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return (id, block) probes for other blocks where a row may match a different component.

    For each shingle, rows in the largest component do not probe, so they are never compared with
    each other. For any other pair, the row in the higher block probes if the overlap can reach the
    threshold. The overlap is at most the number of shared prefix columns (hot ones are assumed to
    match) plus the length of the longer suffix (``tail``, the columns after the prefix).
    """
    num, denom = similarity.threshold.as_integer_ratio()
    assigned = (
        candidates.join(broadcast_if_small(assignments.drop("leader")), "id")
        .join(broadcast_if_small(components), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select(
            "*", *alias_columns(hot="size(leading) - cool", tail="size - size(leading)")
        )
    )
    entries = _cross_component_entries(
        _explode_prefix_entries(
            materialize(assigned, "located"), similarity, spare=True
        )
    )
    block_stats = entries.groupBy("shingle", F.col("block").alias("host")).agg(
        *alias_columns(
            least_size="min(size)",
            most_size="max(size)",
            most_reach="max(reach)",
            most_tail="max(tail)",
            sole_component="IF(min(component) = max(component), min(component), NULL)",
            stays_home="bool_or(component = largest)",
        )
    )
    should_probe = """component != largest AND (host < block OR stays_home)
        AND least_size <= reach AND size <= most_reach"""
    probe_aggs = alias_columns(
        due="bool_or(due)",
        most_overlap="count_if(place < cool) + max(hot) + max(greatest(tail, most_tail))",
        least_size_sum="min(size + least_size)",
    )
    return (
        skew_safe_join(
            entries.filter("place < cool OR component != largest"),
            block_stats,
            ["shingle"],
        )
        .filter("host != block AND NOT component <=> sole_component")
        .filter(
            f"least_size * {num} <= size * {denom} AND size * {num} <= most_size * {denom}"
        )
        .withColumn("due", F.expr(should_probe))
        .filter("due OR place < cool")
        .groupBy("id", "host")
        .agg(*probe_aggs)
        .filter(f"due AND most_overlap * {num + denom} >= least_size_sum * {num}")
        .selectExpr("id", "host AS block")
    )


def _count_links(
    shingle_sets: DataFrame,
    candidates: DataFrame,
    members: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Count the other identical or similar rows for each distinct set, returning (first_id, links).

    For pairs that span two blocks, only the row in the higher block probes, to avoid double counting.
    """
    entries = _explode_prefix_entries(
        skew_safe_join(candidates, members.select("id", "block"), ["id"]), similarity
    )
    block_stats = entries.groupBy("shingle", F.col("block").alias("host"))
    block_stats = block_stats.agg(
        *alias_columns(least_size="min(size)", most_reach="max(reach)")
    )
    probes = (
        skew_safe_join(entries, block_stats, ["shingle"])
        .filter("host < block AND least_size <= reach AND size <= most_reach")
        .selectExpr("id", "host AS block")
        .distinct()
    )
    duplicate_counts = shingle_sets.filter("id IS NOT NULL AND size > 0").groupBy(
        F.col("first_id").alias("id")
    )
    duplicate_counts = duplicate_counts.agg(*alias_columns(copies="count(*)"))
    weighted_members = skew_safe_join(members, duplicate_counts, ["id"])
    rows = _partition_by_block(
        weighted_members, weighted_members, materialize(probes, "visits"), "copies"
    )
    counts = map_batches(
        rows, "id long, partners long", partial(count_partners, similarity)
    )
    counts = counts.union(duplicate_counts.selectExpr("id", "copies - 1"))
    return counts.groupBy(F.col("id").alias("first_id")).agg(
        *alias_columns(links="sum(partners)")
    )


def _partition_by_block(
    members: DataFrame, hosts: DataFrame, probes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Partition by block, sorting each block's members before its probe rows.

    Rows are shuffled as text, which is their most compact representation.
    """
    probe_rows = listed_rows(members.withColumnRenamed("block", "home"), probes, "id")
    rows = hosts.selectExpr(
        "block", "false AS visiting", "id", *extra_cols, "text"
    ).union(
        probe_rows.filter("block != home").selectExpr(
            "block", "true", "id", *extra_cols, "text"
        )
    )
    return rows.repartition("block").sortWithinPartitions("block", "visiting", "id")


def _multiply_blocks(
    partitioned_rows: DataFrame, similarity: Similarity, *, with_itself: bool
) -> DataFrame:
    """Multiply the blocks in each partition and return the resulting (id, other) edges."""
    multiply_fn = partial(multiply_blocks, similarity, with_itself)
    return map_batches(partitioned_rows, "id long, other long", multiply_fn)
