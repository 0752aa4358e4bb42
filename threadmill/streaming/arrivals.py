"""File source configuration and backfill for streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.requests import redact_secrets
from threadmill.schema import SCHEMAS
from threadmill.session import map_concurrently, get_shuffle_partitions
from threadmill.sources import files
from threadmill.sources.dataset import Dataset

_MIN_ROWS_PER_FILE = 5000


@dataclass(frozen=True)
class Arrivals:
    """A file source with one Parquet folder per log under ``inbox``, read oldest file first.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Otherwise it
    processes the available files and returns. Setting ``complete`` guarantees that every log in
    the inbox has been delivered up to the highest seq across all logs.
    """

    inbox: str
    files_per_batch: int = 1000
    interval: str | None = None
    complete: bool = False

    def read(self, spark: SparkSession, log: str) -> DataFrame:
        """Read a log as a stream with its declared schema."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.schema(SCHEMAS[log]).parquet(f"{self.inbox}/{log}")

    def read_all(self, spark: SparkSession, log: str) -> DataFrame:
        """Read all of a log's available files as a batch DataFrame."""
        return spark.read.schema(SCHEMAS[log]).parquet(f"{self.inbox}/{log}")

    @classmethod
    def backfill(
        cls, source: Dataset, logs: Sequence[str], inbox: str, num_batches: int
    ) -> Arrivals:
        """Backfill ``inbox``, in order, with the stored log rows that it is missing.

        Passwords are redacted from request bodies. Ordering relies on file modification times,
        so the file system must preserve them.
        """
        spark = source.spark
        max_rows = max(
            map_concurrently(spark, lambda log: source.table(log).count(), logs)
        )
        files_per_batch = min(
            1 + max_rows // (num_batches * _MIN_ROWS_PER_FILE),
            get_shuffle_partitions(spark),
        )

        def backfill_log(log: str) -> None:
            _write_arrival_files(
                source.table(log), f"{inbox}/{log}", num_batches * files_per_batch
            )

        map_concurrently(spark, backfill_log, logs)
        return cls(inbox, files_per_batch, complete=True)


def sanitize_log_rows(rows: DataFrame) -> DataFrame:
    """Redact secrets from any request bodies so the rows are safe to write to a target."""
    return redact_secrets(rows) if "body" in rows.columns else rows


def _write_arrival_files(rows: DataFrame, folder: str, file_count: int) -> None:
    """Append rows whose key (the first column) is not in ``folder``, timestamping files in key order.

    Files are published oldest first, so the next run can complete an interrupted write.
    """
    spark, key = rows.sparkSession, rows.columns[0]
    if folder_exists := files.exists(spark, folder):
        rows = rows.join(
            spark.read.schema(rows.schema).parquet(folder), key, "left_anti"
        )
        if rows.isEmpty():
            return
    # Duplicates share a key, so salt it with the input partition ID to avoid skew.
    partitioned_df = rows.withColumn("_split", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(file_count, key, "_split").drop(
        "_split"
    )
    staging_folder = f"{folder}-{files.unique_name()}"
    sanitize_log_rows(partitioned_df).write.parquet(staging_folder)
    file_names = [
        name
        for name in files.list_names(spark, staging_folder)
        if name.endswith(".parquet")
    ]
    start_seconds = (
        max(
            int(time.time()) - len(file_names),
            files.get_latest_modification_time(spark, folder) // 1000,
        )
        + 1
    )
    for mtime_seconds, name in enumerate(file_names, start_seconds):
        files.set_modification_time(
            spark, f"{staging_folder}/{name}", 1000 * mtime_seconds
        )
        if folder_exists:
            files.rename(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    if not folder_exists:
        files.rename(spark, staging_folder, folder)
