"""Profile ids and keys of schemaless collections from (line_no, coll_name, json_text) rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, evaluate_once
from docferry.functions.json_values import classify_id, is_uuid, member_text
from docferry.operators.documents import (
    DOCUMENT,
    ID_FIELD,
    parse_valid_documents,
    parsed_field,
    with_document_fields,
)
from docferry.operators.joins import skew_safe_join
from docferry.storage import create_local_df

_SHAPES = ("number", "oid", "other", "string")


def profile_id_shapes(lines_df: DataFrame) -> DataFrame:
    """Count each collection's lines by id type and infer the type of its key column."""
    string_id = F.when(F.expr("shape = 'string'"), parsed_field(0).cast("string"))
    classified_df = _with_id_shape(lines_df).select(
        "coll_name",
        "shape",
        *alias_columns(readable=f"{DOCUMENT} IS NOT NULL", uuid=is_uuid(string_id)),
    )
    counts_df = classified_df.groupBy("coll_name").agg(
        *alias_columns(
            malformed="count_if(NOT readable)",
            no_id="count_if(readable AND shape IS NULL)",
            object_ids="count_if(shape = 'oid')",
            uuid_ids="count_if(uuid)",
            text_ids="count_if(NOT uuid)",
            number_ids="count_if(shape = 'number')",
            compound_ids="count_if(shape = 'other')",
        )
    )
    only_uuids = (
        "uuid_ids > 0 AND object_ids + text_ids + number_ids + compound_ids = 0"
    )
    return counts_df.withColumn("id_type", F.expr(f"IF({only_uuids}, 'UUID', 'TEXT')"))


def find_id_collisions(lines_df: DataFrame) -> DataFrame:
    """Find ids of different types that collide as string keys, such as 42 and "42"."""
    id_text = member_text(parsed_field(0), F.col("json_text"), ID_FIELD)
    grouped_ids = (
        _with_id_shape(lines_df)
        .filter("shape IS NOT NULL")
        .groupBy("coll_name", id_text.alias("id"))
    )
    shapes_sql = ", ".join(
        f"IF(bool_or(shape = '{shape}'), '{shape}', NULL)" for shape in _SHAPES
    )
    return grouped_ids.agg(
        *alias_columns(
            shapes=f"concat_ws(',', {shapes_sql})",
            line_count="count(*)",
            first_line="min(line_no)",
            last_line="max(line_no)",
        )
    ).filter("contains(shapes, ',')")


def _with_id_shape(lines_df: DataFrame) -> DataFrame:
    return with_document_fields(lines_df, [ID_FIELD]).withColumn(
        "shape", evaluate_once(classify_id(parsed_field(0)))
    )


def resolve_declared_keys(
    mappings_df: DataFrame, configured_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return (coll_name, key_fields, key_source) for each collection with a declared key.

    ``configured_keys`` take precedence over metadata keys, whose fields are ordered by ``key_seq``.
    """
    configured_keys_df = create_local_df(
        mappings_df.sparkSession,
        (
            {"coll_name": name, "key_fields": list(fields)}
            for name, fields in configured_keys.items()
        ),
        "coll_name string, key_fields array<string>",
    )
    ordered_fields_sql = (
        "sort_array(collect_list(struct(key_seq, source_field))).source_field"
    )
    metadata_keys_df = (
        mappings_df.filter(
            F.isnotnull("key_seq") & ~F.col("coll_name").isin(list(configured_keys))
        )
        .groupBy("coll_name")
        .agg(*alias_columns(key_fields=ordered_fields_sql, key_source="'metadata'"))
    )
    return metadata_keys_df.unionByName(
        configured_keys_df.withColumn("key_source", F.lit("setting"))
    )


def find_duplicate_document_keys(lines_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Find key values shared by multiple documents, using ``_id`` if no key is declared."""

    def format_key_field(field: Column) -> Column:
        value = member_text(
            F.try_element_at(DOCUMENT, field), F.col("json_text"), field
        )
        return F.concat(field, F.lit("="), F.coalesce(value, F.lit("NULL")))

    key_fields = F.expr(f"nvl(key_fields, array('{ID_FIELD}'))")
    key_cols = alias_columns(
        key_text=F.array_join(F.transform(key_fields, format_key_field), "|"),
        key_source="nvl(key_source, 'default')",
    )
    return (
        parse_valid_documents(skew_safe_join(lines_df, keys_df, ["coll_name"], "left"))
        .groupBy("coll_name", *key_cols)
        .agg(*alias_columns(docs="count(*)", first_line="min(line_no)"))
        .filter("docs > 1")
    )
