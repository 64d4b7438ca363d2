"""Profile the JSON paths in schemaless collections, at any nesting depth."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.functions.columns import alias_columns
from docferry.functions.json_trees import extract_path_types, sanitize_key

_PATH_COUNTS_SCHEMA = (
    "coll_name string, path string, kind string, value_count bigint, docs bigint"
)


def count_nested_paths(lines: DataFrame) -> DataFrame:
    """Count values and documents per collection, path (such as ``items[].sku``) and JSON type.

    No built-in function traverses documents of arbitrary depth, so this is done in Python.
    Counts are pre-aggregated per path in each Arrow batch, so individual values are never shuffled.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            collection_names, json_texts = batch[0].to_pylist(), batch[1].to_pylist()
            counters = {name: (Counter(), Counter()) for name in set(collection_names)}
            for name, path_types in zip(
                collection_names, extract_path_types(json_texts)
            ):
                value_counts, doc_counts = counters[name]
                value_counts.update(path_types)
                doc_counts.update(set(path_types))
            rows = [
                {
                    "coll_name": name,
                    "path": sanitize_key(path),
                    "kind": json_type,
                    "value_count": count,
                    "docs": doc_counts[path, json_type],
                }
                for name, (value_counts, doc_counts) in counters.items()
                for (path, json_type), count in value_counts.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return (
        lines.select("coll_name", "json_text")
        .mapInArrow(count_paths, _PATH_COUNTS_SCHEMA)
        .groupBy("coll_name", "path", "kind")
        .agg(*alias_columns(value_count="sum(value_count)", docs="sum(docs)"))
    )
