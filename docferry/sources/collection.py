"""Batch and streaming readers for the source collection of a load."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.ranges import RangeSplit
from docferry.sources.stages import Stage, apply_stages
from docferry.sources.text_files import read_export

EXPORT_FORMAT = "export"


@dataclass(frozen=True)
class Source:
    """The location and read settings of a source collection.

    ``format`` is any Spark data source, including document store connectors, and ``options`` are
    passed through unchanged. The ``export`` format reads JSON Lines files without parsing them.
    Spark infers the schema if ``schema`` is omitted. ``split`` repartitions rows by key range,
    which requires a shuffle, so the source partitioning is preserved by default.
    """

    format: str = "parquet"
    path: str | None = None
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    stages: tuple[Stage, ...] = ()
    split: RangeSplit | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the collection and apply the pipeline stages."""
        if self.format == EXPORT_FORMAT:
            df = read_export(spark, self.path)
        else:
            df = spark.read.options(**self.options).load(
                self.path, self.format, self.schema
            )
        df = apply_stages(df, self.stages)
        return self.split.repartition(df) if self.split else df

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a stream, such as new files in a folder, and apply the stages."""
        if self.format == EXPORT_FORMAT or not self.schema:
            raise ValueError(
                "A stream needs a declared schema and one of Spark's own formats"
            )
        reader = spark.readStream.options(**self.options)
        return apply_stages(
            reader.load(self.path, self.format, self.schema), self.stages
        )
