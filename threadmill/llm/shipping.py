"""Distribute code and files to the executors through shared storage."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from threadmill.sources import files
from threadmill.sources.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all current and future executors, and return its ``SparkFiles`` name."""
    name = files.unique_name()
    spark.sparkContext.addFile(_stage_file(spark, name, content))
    return name


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers where it is not installed.

    Skipped if the library was imported from an archive, as ``--py-files`` already shipped it.
    """
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        name = f"{_PACKAGE_DIR.name}-{files.unique_name()}.zip"
        spark.sparkContext.addPyFile(_stage_file(spark, name, buffer.getvalue()))
        _shipped_contexts.add(spark.sparkContext)


def _stage_file(spark: SparkSession, name: str, content: bytes) -> str:
    path = files.qualify_path(spark, f"{new_scratch_folder(spark).location}/{name}")
    files.create_file(spark, path, content)
    return path
