"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.tables import (
    identity,
    select_kept_documents,
    look_up,
    salted_join,
    store,
)
from threadmill.llm.text import WHITE_SPACE, sha256, text_or_empty, remove_characters


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``digest``
    of the text without whitespace, and the row's ``identity``. Each group keeps the document with
    the longest original text, breaking ties by smallest id. Texts are compared in full, so groups
    are exact even if ``digest`` has collisions.

    Null text is treated as empty, and null ids sort last in ties. Duplicate rows all count
    towards the group size and get the same result.
    """
    text = text_or_empty()
    rank = F.struct((-F.length(text)).alias("shortness"), identity().alias("identity"))
    rows = docs.select(
        rank.alias("rank"), remove_characters(text, WHITE_SPACE).alias("content")
    )
    rows = rows.withColumn("digest", digest(F.col("content")))
    return _join_duplicate_groups(rows, store(_groups(rows, salts))).select(
        "rank.identity.doc_id",
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        "digest",
        "rank.identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per duplicate group, as selected by ``find_exact_duplicates``."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def _groups(rows: DataFrame, salts: int) -> DataFrame:
    """Compute ``winner`` and ``group_size`` per content, keeping it only for digest collisions.

    Each partition has a single salt, so its partial aggregate shuffles each content only once.
    The salted aggregation merges those rows, so the final aggregation sees at most ``salts`` rows
    even for a hot key.
    """
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", F.when(has_collision, F.col("content")))


def _join_duplicate_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows to their groups, on the digest alone where it is unique to avoid shuffling text."""
    unique_digest_groups = groups.filter(F.isnull("content")).drop("content")
    joined = salted_join(rows.drop("content"), unique_digest_groups, ["digest"])
    collisions = groups.filter(F.isnotnull("content"))
    if collisions.isEmpty():
        return joined
    return joined.unionByName(
        look_up(rows, collisions, ["digest", "content"]).drop("content")
    )
