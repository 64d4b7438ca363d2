import os
from pathlib import Path

import pytest

from docferry.ledger.store import Ledger
from docferry.session import build_session
from docferry.sinks.table_store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a non-UTC time zone; neither may affect results."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            # The tests run many short jobs, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "target"))


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger(spark, str(tmp_path / "ledger"))
