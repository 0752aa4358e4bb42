"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a unique scratch folder under the checkpoint folder."""
    return ManagedFolder(spark, f"{get_checkpoint_folder(spark)}/threadmill")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage.

    Parquet is used instead of a checkpoint so that downstream plans can prune columns and
    choose join strategies based on the actual table size.
    """
    return _materialize_to_folder(rows, new_scratch_folder(rows.sparkSession))


class IterationCheckpointer:
    """Materializes each iteration's result, then deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, new_scratch_folder(
            rows.sparkSession
        )
        materialized_df = _materialize_to_folder(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _materialize_to_folder(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    rows.write.parquet(folder.location)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this context."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
