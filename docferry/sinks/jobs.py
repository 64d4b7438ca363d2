"""Predefined jobs that serialize values to text for a target and parse them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.columns import column, alias_columns
from docferry.functions.csv import CsvDialect
from docferry.functions.json_values import (
    elements,
    value_if_type,
    get_member,
    string_at,
)
from docferry.functions.rendering import render
from docferry.functions.times import format_epoch_millis
from docferry.operators.documents import DOCUMENT, parsed_field, with_document_fields
from docferry.sinks.csv_files import RECORDS_PER_FILE, csv_records, write_records
from docferry.sources.csv_files import read_csv_files
from docferry.sources.tables import read_table
from docferry.storage import work_folder


def _render_text_columns(df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
    rendered = {
        name + suffix: render(column(name), df.schema[name].dataType)
        for name in columns
    }
    return df.select("_id", *alias_columns(**rendered))


def render_typed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize numeric, boolean, temporal and binary payment columns to text for loading."""
    payments_df = read_table(spark, data_dir, "payment_docs")
    formatted_df = payments_df.withColumn(
        "sentms", format_epoch_millis(F.col("sentms"))
    )
    columns = (
        "amount settled fxrate risk paidat localat sentms valuedate digest".split()
    )
    return _render_text_columns(formatted_df, columns, "_text")


def nested_fields_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the array, map and struct payment columns to JSON strings, as a flat load does."""
    payments_df = read_table(spark, data_dir, "payment_docs")
    return _render_text_columns(payments_df, ["scores", "fees", "card"], "_json")


def copy_csv_lines(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write payments to bulk-load files and return the CSV records."""
    columns = "_id accountid memo amount settled paidat valuedate digest".split()
    payments_df = read_table(spark, data_dir, "payment_docs").select(*columns)
    path = f"{work_dir or work_folder(spark, 'bulk')}/payments"
    records_df = csv_records(
        payments_df.withColumn("loaded_by", F.lit("BULK, v1")), keep=["_id"]
    )
    write_records(records_df, path, records_per_file)
    return records_df


def csv_dialect_roundtrip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delimiter: str = "|",
    quote: str = '"',
    escape: str = '"',
    null_marker: str = r"\N",
) -> DataFrame:
    """Write transactions to bulk-load files in the given CSV dialect and read them back."""
    dialect = CsvDialect(delimiter, quote, escape, null_marker)
    transactions_df = read_table(spark, data_dir, "txn_docs").select(
        *alias_columns(id="_id", customer_id="customerid"), "status", "note"
    )
    path = f"{work_dir or work_folder(spark, 'bulk')}/transactions"
    write_records(csv_records(transactions_df, dialect), path)
    return read_csv_files(spark, path, transactions_df.schema, dialect)


def document_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed and nested fields from the document table to verify that it is queryable."""
    field_names = ["status", "shipping", "items", "customerId"]
    status, shipping, items, customer = map(parsed_field, range(len(field_names)))
    total_qty = F.aggregate(
        "items",
        F.expr("CAST(0 AS DECIMAL(38, 0))"),
        lambda total, item: total
        + F.zeroifnull(value_if_type(get_member(item, "qty"), "BIGINT")),
    )
    return (
        with_document_fields(
            read_table(spark, data_dir, "doc_target"), field_names, "doc"
        )
        .withColumn("items", elements(items))
        .select(
            "id",
            *alias_columns(
                is_object=F.isnotnull(DOCUMENT),
                status=string_at(status, F.col("doc"), "status"),
                city=string_at(
                    get_member(shipping, "city"), F.col("doc"), "shipping", "city"
                ),
                express=value_if_type(get_member(shipping, "express"), "BOOLEAN"),
                item_count=F.array_size("items"),
                total_qty=total_qty.try_cast("bigint"),
                has_customer_key=F.when(F.isnotnull(DOCUMENT), F.isnotnull(customer)),
            ),
        )
    )
