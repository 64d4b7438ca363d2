"""Read logs and JSON Lines exports as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns
from docferry.operators.joins import skew_safe_join
from docferry.operators.ordering import with_presorted_row_number
from docferry.storage import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file, file_size, line_text, line_no), numbered from 1 in each file.

    Lines are delimited by line feeds only. Large files are split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *alias_columns(
            file="_metadata.file_path",
            file_size="_metadata.file_size",
            split="_metadata.file_block_start",
            line_text="value",
        )
    )
    return with_presorted_row_number(lines, ["file"], ["split"], "line_no").drop(
        "split"
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file or directory as (log_file, line_no, line_text), keeping lines verbatim."""
    lines = read_lines(spark, path)
    # The reader strips the byte order mark (BOM). Detect it by comparing the file size with the
    # total bytes in the file's lines.
    missing_bytes_sql = "any_value(file_size) - sum(octet_length(line_text) + 1)"
    bom_files = lines.groupBy("file").agg(
        *alias_columns(lacking=missing_bytes_sql, line_no="1L")
    )
    bom_files = materialize(bom_files.filter("lacking IN (2, 3)"), "marked-files")
    restored_text = F.concat(
        F.when(F.isnull("lacking"), "").otherwise("\ufeff"), "line_text"
    )
    return skew_safe_join(lines, bom_files, ["file", "line_no"], "left").select(
        *alias_columns(log_file="file"),
        "line_no",
        *alias_columns(line_text=restored_text)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export as (line_no, coll_name, dumped_at, json_text).

    The collection name is the file name up to the first dot, as in ``purchases.0007.jsonl``.
    Lines are numbered consecutively across a collection's files, ordered by file path.
    """
    lines = spark.read.text(path).select(
        *alias_columns(
            coll_name="substring_index(_metadata.file_name, '.', 1)",
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            dumped_at="_metadata.file_modification_time",
            json_text="value",
        )
    )
    numbered_lines = with_presorted_row_number(
        lines, ["coll_name"], ["file", "split"], "line_no"
    )
    return numbered_lines.select("line_no", "coll_name", "dumped_at", "json_text")
