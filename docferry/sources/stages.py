"""Filter and projection stages in MongoDB-style aggregation pipeline syntax.

Stages are translated to ``where`` and ``select`` calls, which Spark pushes down into the scan.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from docferry.functions.casts import convert
from docferry.functions.columns import quoted

Stage = Mapping[str, Mapping[str, object]]

_COMPARISONS = {
    "$eq": operator.eq,
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}
_NEGATIONS = {"$ne": "$eq", "$nin": "$in"}
_LOGICAL_OPERATORS = {"$and": operator.and_, "$or": operator.or_}
_COMPARABLE_TYPES = {
    str: StringType,
    bool: BooleanType,
    int: NumericType,
    float: NumericType,
}


def parse_stages(text: str) -> tuple[Stage, ...]:
    """Parse a JSON array of ``$match`` and ``$project`` stages, rejecting anything else."""
    stages = json.loads(text)
    if not isinstance(stages, list):
        raise ValueError("The stages must be a JSON array")
    for stage in stages:
        keys = list(stage) if isinstance(stage, dict) else []
        if keys not in (["$match"], ["$project"]) or not isinstance(
            stage[keys[0]], dict
        ):
            raise ValueError(
                f"Unsupported stage {json.dumps(stage)}; use $match or $project"
            )
    return tuple(stages)


def apply_stages(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply the stages in order."""
    for stage in stages:
        if "$match" in stage:
            df = df.filter(_build_match_filter(df.schema, stage["$match"]))
        else:
            df = df.select(
                *map(quoted, _resolve_projection(df.columns, stage["$project"]))
            )
    return df


def _resolve_projection(
    columns: list[str], projection: Mapping[str, object]
) -> list[str]:
    """Return the columns flagged 1, or all but those flagged 0. Keep ``_id`` unless flagged 0."""
    unsupported = [name for name, flag in projection.items() if flag not in (0, 1)]
    unknown = [name for name in projection if name not in columns]
    if unsupported or unknown or not projection:
        raise ValueError(
            f"$project takes top-level fields flagged 0 or 1, not {unsupported + unknown};"
            f" available: {columns}"
        )
    include_flags = {
        bool(flag) for name, flag in projection.items() if name != "_id"
    } or {bool(projection["_id"])}
    if len(include_flags) > 1:
        raise ValueError(
            "$project cannot both include and exclude fields other than _id"
        )
    include_unlisted = not include_flags.pop()
    return [
        name
        for name in columns
        if projection.get(name, include_unlisted or name == "_id")
    ]


def _build_match_filter(schema: StructType, criteria: Mapping[str, object]) -> Column:
    conditions = []
    for name, spec in criteria.items():
        if name in _LOGICAL_OPERATORS:
            conditions.append(
                reduce(
                    _LOGICAL_OPERATORS[name],
                    [_build_match_filter(schema, clause) for clause in spec],
                )
            )
            continue
        column, data_type = _resolve_field(schema, name)
        comparisons = spec if isinstance(spec, dict) and "$date" not in spec else None
        for op, operand in (comparisons or {"$eq": spec}).items():
            conditions.append(_build_predicate(column, data_type, op, operand))
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def _resolve_field(schema: StructType, path: str) -> tuple[Column, DataType]:
    data_type, segments = schema, path.split(".")
    for segment in segments:
        if not isinstance(data_type, StructType) or segment not in data_type.names:
            raise ValueError(
                f"$match names the unknown field {path}; available: {schema.names}"
            )
        data_type = data_type[segment].dataType
    return F.col(".".join(map(quoted, segments))), data_type


def _build_predicate(
    column: Column, data_type: DataType, op: str, operand: object
) -> Column:
    if op in _NEGATIONS:
        return ~_build_predicate(column, data_type, _NEGATIONS[op], operand).eqNullSafe(
            True
        )
    if op == "$exists":
        return column.isNotNull() if operand else column.isNull()
    if op == "$eq" and operand is None:
        return column.isNull()
    if op == "$in" and isinstance(operand, list):
        is_in_list = column.isin(
            [
                _operand_to_literal(item, data_type)
                for item in operand
                if item is not None
            ]
        )
        return is_in_list | column.isNull() if None in operand else is_in_list
    if op in _COMPARISONS:
        return _COMPARISONS[op](column, _operand_to_literal(operand, data_type))
    raise ValueError(f"Unsupported $match test {json.dumps({op: operand})}")


def _operand_to_literal(operand: object, data_type: DataType) -> Column:
    if isinstance(operand, dict) and isinstance(operand.get("$date"), str):
        return convert(F.lit(operand["$date"]), StringType(), data_type)
    if not isinstance(data_type, _COMPARABLE_TYPES.get(type(operand), ())):
        raise ValueError(
            f"$match cannot compare {data_type.simpleString()} with {operand!r}"
        )
    return F.lit(operand)
