"""Schemas and a reader for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_TRANSACTION = (
    "_id string, customerid bigint, ordertotal string, status string, createdat string"
)

SCHEMAS = {
    # The transactions collection, its incremental feed in arrival order, and its flat target.
    "txn_docs": (
        f"{_TRANSACTION}, note string, shipping struct<city: string, zip: string,"
        " express: boolean>, basket array<struct<sku: string, qty: int>>"
    ),
    "txn_feed": f"feed_seq bigint, read_at timestamp, {_TRANSACTION}",
    "txn_target": (
        "id string, customer_id bigint, order_total decimal(18,2), status string,"
        " created_at timestamp, created_by string"
    ),
    # A JSON Lines export of schemaless collections, their field mappings and a document target.
    "raw_docs": "line_no bigint, coll_name string, dumped_at timestamp, json_text string",
    "field_mappings": (
        "coll_name string, source_field string, target_column string, target_type string,"
        " key_seq int"
    ),
    "doc_target": "id string, doc string",
    # A collection that covers every data type.
    "payment_docs": (
        "_id bigint, accountid bigint, entryno int, memo string, amount decimal(18,2),"
        " fxrate double, risk float, settled boolean, paidat timestamp, localat timestamp_ntz,"
        " valuedate date, sentms bigint, digest binary, scores array<float>,"
        " fees map<string,int>, card struct<brand: string, tier: int>"
    ),
    # Runs, their partitions, partition status updates, and run logs.
    "ledger_runs": (
        "table_name string, run_id bigint, run_type string, prev_run_id bigint,"
        " start_time timestamp, end_time timestamp, run_info string, status string"
    ),
    "ledger_details": (
        "table_name string, run_id bigint, token_min bigint, partition_id bigint,"
        " token_max bigint, status string, start_time timestamp, run_info string"
    ),
    "ledger_updates": (
        "update_seq bigint, table_name string, run_id bigint, token_min bigint,"
        " partition_id bigint, status string, run_info string, reported_at timestamp"
    ),
    "load_logs": "log_file string, line_no bigint, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
