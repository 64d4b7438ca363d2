"""Tests for JDBC loads, using a database embedded in the Spark session's JVM."""

import logging
from dataclasses import replace

import pytest

from docferry.definitions import sql_definitions
from docferry.operators.mapping import FlatMapping
from docferry.plans import jobs
from docferry.plans.load import LoadPlan
from docferry.sinks.hosts import Hosts
from docferry.sinks.jdbc import Database
from tests.helpers import assert_rows_equal, connect_duckdb, frame

PLAN = LoadPlan("shop.things", FlatMapping(), unique_keys=True, buckets=4)
ROW_SCHEMA = "id string, amount int"


@pytest.fixture(scope="module")
def numbers(spark):
    return frame(spark, ROW_SCHEMA, [(str(number), number) for number in range(40)])


def test_upsert_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = (
        connect_duckdb(data_dir)
        .sql(sql_definitions()["migrate_flat_replace"])
        .to_arrow_table()
    )
    assert_rows_equal(jobs.migrate_database_replace(spark, str(data_dir)), expected)


def test_invalid_connection_settings_are_rejected():
    with pytest.raises(ValueError, match="At least one"):
        Hosts.parse(" , ")
    with pytest.raises(ValueError, match="isolation level"):
        Database("jdbc:any", isolation="SOMETIMES")
