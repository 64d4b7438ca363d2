"""Shared storage utilities for small control files, work directories and intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.functions.columns import alias_columns

# A local file system overwrites on rename, so the existence check and rename run under a lock.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on any Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._locate("")).getLength()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_name = f".draft-{unique_name()}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        destination = self._locate(new_name)
        self._files.mkdirs(destination.getParent())
        with _RENAME_LOCK:
            destination_exists = self._files.exists(destination)
            if not destination_exists and self._files.rename(
                self._locate(name), destination
            ):
                return
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{new_name}")
        raise OSError(f"Could not rename {name} to {new_name} in {self.path}")


def unique_name() -> str:
    return uuid.uuid4().hex


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def work_folder(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which all executors can read and write.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_single_process(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _temporary_root()
    return f"{root.rstrip('/')}/{label}-{unique_name()}"


@cache
def _temporary_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='docferry-')}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a work directory and read it back, so later steps survive executor loss.

    This also gives Spark size statistics for deciding whether to broadcast the result in a join.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, aggregate_sql: str
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and compute a SQL aggregate in the same pass (0 for empty input)."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *alias_columns(measure=aggregate_sql)), label
    )
    return materialized_df, get_observed_metrics(observation).get("measure") or 0


def get_observed_metrics(observation: Observation) -> dict[str, int]:
    """Return a completed action's metrics, or ``{}`` if Spark pruned the observed step as empty."""
    return observation.get if observation._jo.getRow().size() else {}


def to_arrow_table(
    rows: Iterable[Mapping[str, object]], schema: StructType
) -> pa.Table:
    """Convert a few driver-side rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as load counters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)
