"""Bloom filter joins between wide rows and a stored key table, to avoid shuffling unmatched rows.

A small key table is broadcast. For a larger one, a size-bounded Bloom filter prefilters the rows so
that only candidate matches are shuffled for the join. The result is always exact: an undersized
filter only lets more false positives into the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns
from docferry.operators import joins
from docferry.shipping import ship_package

# 32 MB, giving a false positive rate under 1% for 16 million keys and 15% for 64 million.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4


def listed_rows(
    rows: DataFrame, listed: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join ``rows`` with ``listed`` on the integer column ``key``."""
    candidates_df = rows.filter(_bloom_might_contain(column(key), listed, key))
    return candidates_df.join(joins.broadcast_if_small(listed), [key], how)


def unlisted_rows(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer ``key`` is null or not in ``listed``, preserving their columns."""
    might_match = _bloom_might_contain(column(key), listed, key)
    false_positives_df = rows.filter(might_match).join(
        joins.broadcast_if_small(listed), [key], "left_anti"
    )
    return rows.filter(~might_match).unionByName(false_positives_df)


def _bloom_might_contain(value: Column, listed: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate over ``listed``, or a literal true if it will be broadcast."""
    if joins.estimated_bytes(listed) <= joins.BROADCAST_BYTES:
        return F.lit(True)
    words = np.zeros(
        min(listed.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS), np.int64
    )
    word_index, mask = _bloom_word_and_mask(column(key), len(words))
    word_masks = (
        listed.groupBy(*alias_columns(place=word_index))
        .agg(*alias_columns(mask=F.bit_or(mask)))
        .toArrow()
    )
    words[word_masks["place"].to_numpy()] = word_masks["mask"].to_numpy()
    broadcast_filter = listed.sparkSession.sparkContext.broadcast(words)

    def all_bits_set(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            masks.to_numpy() & ~broadcast_filter.value[word_indices.to_numpy()] == 0
        )

    ship_package(listed.sparkSession)
    return F.arrow_udf(all_bits_set, "boolean")(
        *_bloom_word_and_mask(value, len(words))
    )


def _bloom_word_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    """Hash a key to a Bloom filter word index and a mask of three bits within that word."""
    key_hash = F.xxhash64(key.cast("long"))
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return F.shiftrightunsigned(key_hash, 18) % words, first.bitwiseOR(
        second
    ).bitwiseOR(third)
