"""Parse constant audit columns from configuration strings."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_CURRENT_TIMESTAMP_KEYWORDS = ("CURRENTTIMESTAMP", "CURRENT_TIMESTAMP")
_BIGINT_RANGE = range(-(2**63), 2**63)

Constant = str | bool | int | float | datetime


def parse_constants(
    names: str, values: str, run_time: datetime, separator: str = ","
) -> dict[str, Constant]:
    """Split both strings on the ``separator`` regex and map names to parsed values, in order."""
    name_list = _split(names, separator)
    value_list = _split(values, separator)
    if len(name_list) != len(value_list):
        raise ValueError(
            f"{len(name_list)} constant columns {name_list} "
            f"cannot take {len(value_list)} values {value_list}"
        )
    if len(set(name_list)) < len(name_list):
        raise ValueError(f"A constant column is declared twice in {name_list}")
    return {
        name: parse_constant(text, run_time)
        for name, text in zip(name_list, value_list)
    }


def parse_constant(text: str, run_time: datetime) -> Constant:
    """Parse a literal into a typed value: ``007`` is 7, ``'007'`` is a string, ``TRUE`` is True.

    ``CURRENT_TIMESTAMP`` resolves to ``run_time``, so it is the same for every row.
    """
    quoted_match = re.fullmatch(r"""(['"])(.*)\1""", text, re.DOTALL)
    content = quoted_match[2] if quoted_match else text
    if content.upper() in _CURRENT_TIMESTAMP_KEYWORDS:
        return run_time
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if re.fullmatch(r"-?[0-9]+", text) and int(text) in _BIGINT_RANGE:
        return int(text)
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", text):
        return float(text)
    return content


def to_literal_columns(constants: Mapping[str, Constant]) -> dict[str, Column]:
    """Convert constants to literal columns, casting all integers to ``bigint``."""
    return {
        name: F.lit(value).cast("bigint") if type(value) is int else F.lit(value)
        for name, value in constants.items()
    }


def _split(text: str, separator: str) -> list[str]:
    return [part.strip() for part in re.split(separator, text) if part.strip()]
