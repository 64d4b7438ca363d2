"""Split a collection into key ranges of roughly equal size."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from docferry.functions.casts import convert
from docferry.functions.columns import column, alias_columns
from docferry.functions.rendering import render

log = logging.getLogger(__name__)

# With this many sampled keys per range, the size of a range varies by about 5%.
SAMPLES_PER_RANGE = 400


@dataclass(frozen=True)
class RangeSplit:
    """Range partitioning: ``sample`` picks split points from a sample, ``single`` uses one range.

    ``files`` uses each row's file path as the split key. Every range then consists of whole files
    and can be read independently, regardless of how the rows are ordered in storage.
    """

    field: str = "_id"
    strategy: str = "sample"
    ranges: int = 16

    def __post_init__(self):
        if self.ranges < 1:
            raise ValueError("A split needs at least one range")
        if self.strategy.lower() not in ("sample", "single", "files"):
            log.warning(
                "Unknown split strategy '%s'; splitting by sample", self.strategy
            )

    @property
    def count(self) -> int:
        return 1 if self.strategy.lower() == "single" else self.ranges

    @property
    def key_name(self) -> str:
        return "_metadata.file_path" if self._by_files else self.field

    @property
    def key(self) -> Column:
        return F.col(self.key_name) if self._by_files else column(self.field)

    @property
    def _by_files(self) -> bool:
        return self.strategy.lower() == "files"

    def bounds(self, rows: DataFrame) -> list[str]:
        """Return the inclusive upper bound of every range except the last, as strings.

        No range is empty.
        """
        if self._by_files and len(rows.inputFiles()) < 2:
            return []
        keys_df = rows.select(self.key.alias("key")).dropna()
        sample = self._sample(
            keys_df.select("*", render(F.col("key"), keys_df.schema[0].dataType))
        )
        return [text for key, text in self._quantiles(sample) if key != sample[-1].key]

    def read(self, rows: DataFrame, bounds: Sequence[str], number: int) -> DataFrame:
        """Return the rows of one range using predicate pushdown. Null keys belong to range 0."""
        if not bounds:
            return rows
        key = self.key
        key_type = rows.select(self.key).schema[0].dataType

        def parse_bound(index: int) -> Column:
            literal = F.lit(bounds[index])
            is_binary = key_type == BinaryType()
            return (
                F.unbase64(literal)
                if is_binary
                else convert(literal, StringType(), key_type)
            )

        if number == 0:
            return rows.filter(F.isnull(key) | (key <= parse_bound(0)))
        filtered_df = rows.filter(key > parse_bound(number - 1))
        return (
            filtered_df.filter(key <= parse_bound(number))
            if number < len(bounds)
            else filtered_df
        )

    def repartition(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows into one Spark partition per range."""
        return rows.repartitionByRange(self.count, self.key)

    def describe(self, rows: DataFrame) -> DataFrame:
        """Return (range_no, min_key, max_key, row_count) per range, for a field without nulls.

        Ranges are numbered from 0. Only one row per task and range is shuffled.
        """
        keys_df = rows.select(self.key.alias("key"))
        return keys_df.groupBy(self._range_no(keys_df, first=0).alias("range_no")).agg(
            *alias_columns(min_key="min(key)", max_key="max(key)", row_count="count(*)")
        )

    def describe_skew(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`describe`, plus ``top_key_rows``: the count of a range's most frequent key.

        Null keys form range 0, and the other ranges are numbered from 1.
        """
        keys_df = rows.select(self.key.alias("key"))
        range_no = F.when(F.isnull("key"), 0).otherwise(
            self._range_no(keys_df.dropna(), first=1)
        )
        key_counts_df = keys_df.groupBy("key").agg(*alias_columns(key_rows="count(*)"))
        return key_counts_df.groupBy(range_no.alias("range_no")).agg(
            *alias_columns(
                min_key="min(key)",
                max_key="max(key)",
                row_count="sum(key_rows)",
                top_key_rows="max(key_rows)",
            )
        )

    def _range_no(self, keys_df: DataFrame, first: int) -> Column:
        split_points = [row.key for row in self._quantiles(self._sample(keys_df))]
        return _bisect(F.col("key"), split_points, first)

    def _sample(self, keys_df: DataFrame) -> list[Row]:
        total_rows = keys_df.count() if self.count > 1 else 0
        if total_rows == 0:
            return []
        fraction = min(1.0, self.count * SAMPLES_PER_RANGE / total_rows)
        return sorted(keys_df.sample(fraction, seed=0).collect())

    def _quantiles(self, sample: list[Row]) -> list[Row]:
        """Return the sampled row at the upper bound of every range except the last.

        A hot key spanning several quantiles yields one bound; it is never split across ranges.
        """
        ranks = [ceil(i * len(sample) / self.count) for i in range(1, self.count)]
        return [row for row, _ in groupby(sample[rank - 1] for rank in ranks if rank)]


def _bisect(key: Column, split_points: Sequence, first: int) -> Column:
    """Return ``first`` plus the number of split points below the key, using binary search."""
    if not split_points:
        return F.lit(first)
    middle = len(split_points) // 2
    lower = _bisect(key, split_points[:middle], first)
    upper = _bisect(key, split_points[middle + 1 :], first + middle + 1)
    return F.when(key <= split_points[middle], lower).otherwise(upper)
