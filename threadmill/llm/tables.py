"""Helpers for materializing intermediate results and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.session import overridden
from threadmill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20

# Clean up shuffle files: they can be corpus-sized and are never read after materialization.
COMPACT_WRITE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss."""
    with overridden(rows.sparkSession, COMPACT_WRITE_CONFIG):
        return materialize(rows)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using salting to handle key skew.

    Each row is salted with its input partition id, and each lookup row is replicated to the salts
    that contain its key. No task receives more rows for a key than one input partition held.
    """
    salt_col = unique_column_name(rows, "salt")
    salted_df = store(rows.withColumn(salt_col, F.spark_partition_id()))
    replicated_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join the materialized ``lookup_df`` if it is small, else use ``salted_join``."""
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def identity() -> Column:
    """Return a composite document key that handles null or duplicate ids.

    The key sorts by id, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def select_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``identity`` that ``verdicts`` marks as ``kept``.

    The join key is a string because a join on structs would not reuse the deduplication shuffle.
    """
    key = unique_column_name(docs, "identity")
    keys_df = (
        verdicts.filter("kept")
        .select(F.col("identity").cast("string").alias(key))
        .distinct()
    )
    deduplicated_df = docs.withColumn(key, identity().cast("string")).dropDuplicates(
        [key]
    )
    return deduplicated_df.join(keys_df, key, "left_semi").drop(key)
