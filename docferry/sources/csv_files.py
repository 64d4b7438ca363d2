"""Read bulk-load CSV files into DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructType

from docferry.functions.columns import alias_columns, evaluate_once
from docferry.functions.csv import CsvDialect
from docferry.functions.rendering import NESTED_TYPES
from docferry.operators.joins import broadcast_if_small
from docferry.operators.ordering import BLOCK_BITS
from docferry.sources.text_files import read_lines
from docferry.storage import materialize


def read_records(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read headerless CSV files as one ``csv_line`` per record, without the trailing line break.

    Files are read line by line, so large files can be split across tasks. A record continues past
    a line feed if an odd number of quotes precede it in the file; quotes are counted per block.
    No intermediate value is larger than a single record.
    """
    lines = read_lines(spark, path).withColumns(
        {
            "block": F.shiftright("line_no", BLOCK_BITS),
            "quotes": dialect.count_quotes(F.col("line_text")),
        }
    )

    def count_preceding_quotes(partition_by: list[str], order_by: str) -> Column:
        return F.sum("quotes").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("quotes")

    # A block's last record has two candidate start lines, depending on whether the block starts
    # inside a quoted field.
    blocks = materialize(
        lines.select("file", "block", "line_no", "quotes")
        .withColumn(
            "odd", count_preceding_quotes(["file", "block"], "line_no") % 2 == 1
        )
        .groupBy("file", "block")
        .agg(
            *alias_columns(
                quotes="sum(quotes)",
                starts="array(max(IF(odd, NULL, line_no)), max(IF(odd, line_no, NULL)))",
            )
        )
        .withColumn(
            "inside", (count_preceding_quotes(["file"], "block") % 2).cast("int")
        )
        .selectExpr(
            "file",
            "block",
            "inside",
            "lag(starts[inside]) IGNORE NULLS OVER (PARTITION BY file ORDER BY block) AS carried",
        ),
        "csv-blocks",
    )
    is_record_start = (
        count_preceding_quotes(["file", "block"], "line_no") + F.col("inside")
    ) % 2 == 0
    start_line_sql = "max(IF(begins, line_no, carried)) OVER (PARTITION BY file, block ORDER BY line_no)"
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    return (
        lines.join(broadcast_if_small(blocks), ["file", "block"])
        .withColumn("begins", is_record_start)
        .withColumn("start", F.expr(start_line_sql))
        .groupBy("file", "start")
        .agg(
            F.regexp_replace(
                F.array_join(F.expr(sorted_lines_sql), "\n"), r"\r\z", ""
            ).alias("csv_line")
        )
        .select("csv_line")
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read headerless CSV files in the given dialect, failing on any schema mismatch."""
    error_message = F.concat(
        F.lit(f"Expected {len(schema)} CSV fields in: "), "csv_line"
    )
    field_count_check = F.when(F.size("fields") == len(schema), True).otherwise(
        F.raise_error(error_message)
    )
    parsed_columns = [
        _parse_field(
            dialect.decode_field(F.get("fields", index)), field.dataType
        ).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        read_records(spark, path, dialect)
        .withColumn("fields", evaluate_once(dialect.split_fields(F.col("csv_line"))))
        .filter(field_count_check)
        .select(*parsed_columns)
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return F.unbase64(text)
    if isinstance(data_type, NESTED_TYPES):
        return F.from_json(text, data_type, {"mode": "FAILFAST"})
    return text.cast(data_type)
