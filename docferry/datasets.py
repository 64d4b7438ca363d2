"""Source collections and source-to-target mappings for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from docferry.operators.export_mapping import ExportFlatMapping
from docferry.operators.mapping import FlatMapping
from docferry.sources.tables import read_table

TRANSACTION_KEY = ["id"]
_TYPES = {"order_total": "decimal(18,2)", "created_at": "timestamp"}

# Maps txn_docs or txn_feed to the txn_target schema.
TRANSACTIONS = FlatMapping(
    renames={
        "_id": "id",
        "customerid": "customer_id",
        "ordertotal": "order_total",
        "createdat": "created_at",
    },
    types=_TYPES,
    omit=("note", "shipping", "basket", "feed_seq", "read_at"),
)

# Maps exported purchases to typed columns; lines that fail conversion are rejected.
PURCHASES = ExportFlatMapping(
    renames={
        "_id": "id",
        "customerId": "customer_id",
        "orderTotal": "order_total",
        "createdAt": "created_at",
    },
    types={"customer_id": "bigint", **_TYPES},
    skip_reasons={
        "customer_id": "bad_customer",
        "order_total": "bad_total",
        "created_at": "bad_time",
    },
)


def read_mapped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions and map them to the flat target schema."""
    return TRANSACTIONS.apply(read_table(spark, data_dir, "txn_docs"))


def read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase export lines, including invalid ones."""
    return read_table(spark, data_dir, "raw_docs").filter("coll_name = 'purchases'")
