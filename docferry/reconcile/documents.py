"""Reconcile export lines with an (id, doc) table using semantic JSON comparison.

Key order, whitespace, escaping and number formatting are ignored; array order, case and type are
significant. Only the last line per id is compared. Source and target are matched in the JVM, so
superseded versions and unmatched documents are never sent to Python.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, evaluate_once
from docferry.functions.json_trees import (
    NULL_FINGERPRINT,
    canonicalize_documents,
    fingerprint,
    sanitize_key,
)
from docferry.operators.export_mapping import ExportDocumentMapping


def diff_documents(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return (id, outcome, line_no), where outcome is 'match', 'changed', 'missing' or 'extra'."""

    @F.arrow_udf("string")
    def fingerprint_documents(json_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint, canonicalize_documents(json_texts.to_pylist())),
            pa.string(),
        )

    outcome_sql = """
        CASE WHEN NOT in_target THEN 'missing' WHEN line_no IS NULL THEN 'extra'
        WHEN identical OR expected = found THEN 'match' ELSE 'changed' END"""
    pairs = _join_expected_and_found(lines, target).withColumn(
        "identical", F.expr("expected = found")
    )
    fingerprints = _summarise_pairs(pairs, ~F.col("identical"), fingerprint_documents)
    return fingerprints.select("id", *alias_columns(outcome=outcome_sql), "line_no")


def diff_document_fields(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Count documents by comparison outcome per top-level field, for ids present on both sides."""

    @F.arrow_udf("map<string, string>")
    def fingerprint_fields(json_texts: pa.Array) -> pa.Array:
        field_fingerprints = [
            document
            and {
                sanitize_key(key): fingerprint(value) for key, value in document.items()
            }
            for document in canonicalize_documents(json_texts.to_pylist())
        ]
        return pa.array(field_fingerprints, pa.map_(pa.string(), pa.string()))

    field_outcomes_sql = f"""
        map_zip_with(expected, found, (field, source, target) ->
            CASE WHEN source = target THEN 'equal_docs' WHEN source != target THEN 'altered_docs'
            WHEN source IS NULL THEN 'gained_docs'
            WHEN source = '{NULL_FINGERPRINT}' THEN 'null_dropped' ELSE 'lost_docs' END)"""
    outcomes = (
        "equal_docs",
        "altered_docs",
        "null_dropped",
        "lost_docs",
        "gained_docs",
    )
    return (
        _summarise_pairs(
            _join_expected_and_found(lines, target),
            F.expr("in_target AND line_no IS NOT NULL"),
            fingerprint_fields,
        )
        .selectExpr(f"explode({field_outcomes_sql}) AS (field, fate)")
        .groupBy("field")
        .agg(
            *alias_columns(
                **{outcome: f"count_if(fate = '{outcome}')" for outcome in outcomes}
            )
        )
    )


def _summarise_pairs(
    pairs: DataFrame, condition: Column, fingerprint_udf: Callable[[Column], Column]
) -> DataFrame:
    """Replace both documents with their fingerprints where ``condition`` holds, otherwise null."""
    doc_cols = ("expected", "found")
    return pairs.withColumns(
        {name: fingerprint_udf(F.when(condition, F.col(name))) for name in doc_cols}
    )


def _join_expected_and_found(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return each id's last export line as ``expected`` and its target document as ``found``."""
    source = (
        ExportDocumentMapping()
        .apply(lines, "line_no")
        .withColumn("id", evaluate_once(F.col("id")))
    )
    return (
        source.filter("id IS NOT NULL")
        .unionByName(target.select("id", "doc"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *alias_columns(
                line_no="max(line_no)",
                in_target="bool_or(line_no IS NULL)",
                expected="max_by(doc, line_no)",
                found="any_value(doc) FILTER (WHERE line_no IS NULL)",
            )
        )
    )
