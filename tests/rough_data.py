"""Copy a data directory and inject nulls, corrupted strings, and edge-case names and timestamps.

All corruption is synthetic. Key columns stay non-null, and duplicate rows remain identical.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import parse_utc

# Key columns for each table.
TABLE_KEYS = {
    "txn_docs": ["_id"],
    "txn_feed": ["feed_seq"],
    "txn_target": ["id"],
    "raw_docs": ["line_no", "coll_name"],
    "doc_target": ["id"],
    "payment_docs": ["_id"],
    "field_mappings": ["coll_name", "source_field", "target_column"],
    "ledger_runs": ["table_name", "run_id"],
    "ledger_details": ["table_name", "run_id", "token_min", "partition_id"],
    "ledger_updates": [
        "update_seq",
        "table_name",
        "run_id",
        "token_min",
        "partition_id",
    ],
    "load_logs": ["log_file", "line_no"],
}
NON_NULLABLE_COLUMNS = ("doc", "line_text")
EDGE_CASE_NAMES = {
    "readings": "it's/a.b `é`",
    "profiles": "Pro files",
    "loyalty_points": "a.b `c`, d",
}
SPECIAL_STRINGS = [*"\0\n\r\t\"'\\ é😀  ", "%s", "$1", "${x}", ", "]
EDGE_CASE_TIMESTAMPS = [
    parse_utc(text)
    for text in ("0001-01-01", "1582-10-10", "1969-12-31 23:59:59.999999")
]


def write_dirty_copy(source: Path, destination: Path) -> None:
    for table_name, key_columns in TABLE_KEYS.items():
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = [_inject_dirty_values(row, key_columns) for row in table.to_pylist()]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            destination / f"{table_name}.parquet",
        )


def _inject_dirty_values(row: dict, key_columns: list[str]) -> dict:
    rng = random.Random(repr([row[column] for column in key_columns]))
    for column, value in row.items():
        draw = rng.random()
        if column in key_columns:
            row[column] = (
                (value - 50) * 3000
                if column == "line_no"
                else EDGE_CASE_NAMES.get(value, value)
            )
        elif draw < 0.02 and column not in NON_NULLABLE_COLUMNS:
            row[column] = None
        elif draw < 0.03 and getattr(value, "tzinfo", None):
            row[column] = rng.choice(EDGE_CASE_TIMESTAMPS)
        elif draw < (0.03 if column == "status" else 0.12) and isinstance(value, str):
            split_index = rng.randrange(len(value) + 1)
            special_string = rng.choice(SPECIAL_STRINGS)
            prefix = value[:split_index]
            suffix = value[split_index:]
            row[column] = rng.choice(
                [
                    prefix,
                    suffix,
                    prefix + special_string + suffix,
                    value + special_string,
                ]
            )
    return row
