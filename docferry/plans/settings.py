"""Parse TOML settings files, each of which configures one load. See the README for all keys.

In any string value, ``${name}`` expands to a caller-supplied variable, ``${env:NAME}`` to an
environment variable, which keeps passwords out of the file, and ``${timestamp}`` to epoch seconds.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from inspect import signature
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from docferry.ledger.store import Ledger
from docferry.operators.constants import Constant, parse_constants
from docferry.operators.export_mapping import ExportDocumentMapping, ExportFlatMapping
from docferry.operators.mapping import DocumentMapping, FlatMapping
from docferry.operators.ranges import RangeSplit
from docferry.plans.load import LoadPlan, run_load
from docferry.plans.report import LoadReport
from docferry.reconcile.checksums import SAMPLE_SIZE
from docferry.sinks.database import DatabaseTarget
from docferry.sinks.hosts import Hosts
from docferry.sinks.jdbc import Database
from docferry.sinks.table_store import Table, TableStore
from docferry.sinks.target import TableTarget, Target
from docferry.sources.collection import Source
from docferry.sources.stages import parse_stages
from docferry.storage import work_folder

MAPPING_MODES = {
    "document": DocumentMapping,
    "flat": FlatMapping,
    "export_document": ExportDocumentMapping,
    "export_flat": ExportFlatMapping,
}


class SettingsError(ValueError):
    """Raised when a settings file is unreadable or its configuration is invalid."""


@dataclass(frozen=True)
class TargetSettings:
    """A target ``table`` stored under ``path``, or in a ``database`` using ``path`` for staging."""

    path: str
    table: str
    copy_of: str | None = None
    database: Database | None = None
    validate: bool = True

    def connect(self, spark: SparkSession) -> Target:
        store = TableStore(spark, self.path)
        if self.database:
            return DatabaseTarget(store, self.table, self.database)
        return TableTarget(store, self.table, self.copy_of)

    def stored_table(self, spark: SparkSession) -> Table:
        """Return the target's Parquet table. Database targets are not supported."""
        if self.database:
            raise SettingsError(
                "Streams and repairs write to Parquet tables, not to a database"
            )
        return TableStore(spark, self.path).table(self.table)


@dataclass(frozen=True)
class Settings:
    """Settings for one load. Without ``ledger_path``, the run is only recorded in a work folder."""

    source: Source
    plan: LoadPlan
    target: TargetSettings
    ledger_path: str | None
    spark_options: Mapping[str, str]

    def run(self, spark: SparkSession) -> LoadReport:
        """Read the source and load it into the target."""
        target = self.target.connect(spark)
        ledger = self.ledger(spark)
        return run_load(self.source.read(spark), self.plan, target, ledger)

    def ledger(self, spark: SparkSession) -> Ledger:
        return Ledger(spark, self.ledger_path or work_folder(spark, "ledger"))


def read_settings(
    path: str | Path, variables: Mapping[str, str] | None = None
) -> Settings:
    """Read and validate a settings file. Unknown keys are rejected to catch typos."""
    now = datetime.now(UTC)
    all_variables = {"timestamp": str(int(now.timestamp())), **(variables or {})}
    all_variables |= {f"env:{name}": value for name, value in os.environ.items()}
    try:
        config = _substitute_variables(
            tomllib.loads(Path(path).read_text(encoding="utf-8")), all_variables
        )
        return _parse_settings(config, now)
    except (OSError, ValueError) as error:
        raise SettingsError(f"{path}: {error}") from error


def _substitute_variables(value: object, variables: Mapping[str, str]) -> object:
    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in variables:
            raise ValueError(f"No value was given for {placeholder[0]}")
        return str(variables[placeholder[1]])

    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return tuple(_substitute_variables(item, variables) for item in value)
    return (
        re.sub(r"\$\{([\w:]+)\}", resolve_placeholder, value)
        if isinstance(value, str)
        else value
    )


def _build_section[Built](
    section: str, factory: Callable[..., Built], values: Mapping, **derived
) -> Built:
    """Validate a section's keys and values, then pass them to ``factory`` as keyword arguments."""
    parameters = signature(factory).parameters
    try:
        signature(factory).bind(**values, **derived)
    except TypeError as error:
        allowed_keys = [name for name in parameters if name not in derived]
        raise ValueError(
            f"[{section}] takes the keys {allowed_keys}: {error}"
        ) from None
    coerced_values = {
        name: _coerce_value(f"{section}.{name}", value, parameters[name].annotation)
        for name, value in values.items()
        if name in parameters
    }
    return factory(**{**values, **coerced_values}, **derived)


def _coerce_value(key: str, value: object, annotation: object) -> object:
    """Validate a value's type, coercing strings to int or bool since variables expand to strings."""
    type_hints = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    allowed_types = tuple(get_origin(hint) or hint for hint in type_hints)
    if isinstance(value, str):
        if int in allowed_types and re.fullmatch(r"-?[0-9]+", value):
            return int(value)
        if bool in allowed_types and value in ("true", "false"):
            return value == "true"
        if any(issubclass(allowed_type, str) for allowed_type in allowed_types):
            return value
    elif isinstance(value, allowed_types):
        return value
    expected = " or ".join(
        allowed_type.__name__
        for allowed_type in allowed_types
        if allowed_type is not NoneType
    )
    raise ValueError(f"{key} must be of type {expected}, not {type(value).__name__}")


def _parse_settings(config: dict, now: datetime) -> Settings:
    def pop_section[Built](
        name: str, factory: Callable[..., Built], **derived
    ) -> Built:
        return _build_section(name, factory, config.pop(name, {}), **derived)

    def build_constants(
        names: str = "",
        values: str = "",
        separator: str = ",",
        run_time: datetime = now,
    ) -> dict[str, Constant]:
        aware_run_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
        return parse_constants(names, values, aware_run_time, separator)

    def build_validation_options(
        enabled: bool = True, sample_size: int = SAMPLE_SIZE
    ) -> dict:
        return {"validate": enabled and target.validate, "sample_size": sample_size}

    target = pop_section("target", _target)
    if isinstance(split := config.get("load", {}).get("split"), dict):
        config["load"]["split"] = _build_section("load.split", RangeSplit, split)
    plan = pop_section(
        "load",
        LoadPlan,
        mapping=pop_section("mapping", _mapping),
        constants=pop_section("constants", build_constants),
        **pop_section("validation", build_validation_options),
    )
    ledger_path = pop_section("ledger", _ledger_path)
    source = pop_section("source", _source)
    spark_options = config.pop("spark", {})
    if config:
        raise ValueError(f"Unknown sections {list(config)}")
    if plan.resume and not ledger_path:
        raise ValueError(
            "A run can only be resumed with the [ledger] path of the earlier one"
        )
    return Settings(source, plan, target, ledger_path, spark_options)


def _ledger_path(path: str | None = None) -> str | None:
    return path


def _source(stages: str = "[]", split: Mapping | None = None, **others) -> Source:
    range_split = (
        None if split is None else _build_section("source.split", RangeSplit, split)
    )
    return _build_section(
        "source",
        Source,
        others | {"stages": parse_stages(stages), "split": range_split},
    )


def _mapping(mode: str = "document", **others) -> object:
    if mode.lower() not in MAPPING_MODES:
        raise ValueError(
            f"The mapping mode must be one of {list(MAPPING_MODES)}, not '{mode}'"
        )
    return _build_section("mapping", MAPPING_MODES[mode.lower()], others)


def _target(database: Mapping | None = None, **others) -> TargetSettings:
    if database is not None:
        hosts = Hosts.parse(database.get("hosts", "localhost"))
        others["database"] = _build_section(
            "target.database", Database, {**database, "hosts": hosts}
        )
    return _build_section("target", TargetSettings, others)
