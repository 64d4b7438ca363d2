"""Distribute this package so that a cluster's Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from docferry.storage import Folder, work_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "docferry-tasks.zip"
_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's code to all executors, once per application.

    This is a no-op when running from an archive, which ``--py-files`` has already distributed.
    """
    sc = spark.sparkContext
    with _LOCK:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in _PACKAGE.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
        folder = Folder(spark, work_folder(spark, "code"))
        folder.publish(_ARCHIVE, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE}")
        _shipped_app_ids.add(sc.applicationId)
