"""DataFrame join and union helpers that stay efficient and balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.session import get_shuffle_partitions

MAX_BROADCAST_IDS = 1_000_000

_UNBOUNDED_PARTITION_COUNT = 50_000_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select().to(schema.toNullable())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_foreign_key(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches an ``id`` in ``parent``."""
    ids = parent.selectExpr("id AS _parent")
    return rows.join(ids, F.expr(f"{column} = _parent"), "left_semi")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized table of ids and add a broadcast hint if it is small enough."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so columns are evaluated before downstream filters and joins.

    Spark pushes a filter down by inlining the expression of every column it references, which
    would decode each request repeatedly. The barrier prevents this without changing the rows.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregation or join result for a join with a table that is skewed on its key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, but such
    a result would reuse its existing partitioning. This hides the partitioning without moving rows.
    """
    return df.coalesce(_UNBOUNDED_PARTITION_COUNT)


def filter_by_batch_keys(
    table: DataFrame, key: str, batch: DataFrame, column: str
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in ``batch[column]``.

    With this prefilter, validating a small batch against a large table only scans the table.
    Joining the full table would shuffle it for every batch.
    """
    return prepare_for_skew_join(
        filter_by_foreign_key(
            table, key, batch.selectExpr(f"{column} AS id").distinct()
        )
    )


def split_by_candidate_keys(
    table: DataFrame, key: Sequence[str], batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``table``, without shuffling it, into rows whose ``key`` may be in ``batch`` and the rest.

    Only the candidate rows need an exact join. The batch keys are broadcast as a Bloom filter of
    bounded size, so false positives increase once there are many millions of keys. Adding the
    candidate rows' keys to ``batch`` does not change the split.
    """
    cast_keys = (
        f"try_cast({name} AS {table.schema[name].dataType.simpleString()})"
        for name in key
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = f"pmod({key_hash}, {MAX_BROADCAST_IDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    words = batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    may_match = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    bloom = F.broadcast(words)
    return table.join(bloom, may_match, "left_semi"), table.join(
        bloom, may_match, "left_anti"
    )


def tiled_pairs(
    rows: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Return each unordered pair of rows within a group once, as the structs ``a`` and ``b``.

    Each row must include its ``group_size``, and ``id_col`` must be unique within a group. Groups
    are hashed into blocks of about ``block_size`` rows, and each pair of blocks gets its own join
    key, so the work per task does not grow with the group size.
    """
    fields = [name for name in rows.columns if name not in (*group_cols, "group_size")]
    num_blocks = f"int(ceil(group_size / {block_size}))"
    block_id = f"int(pmod(xxhash64({id_col}), {num_blocks}))"
    join_keys = [*group_cols, "block_a", "block_b"]
    left, right = (
        rows.selectExpr(
            *group_cols,
            f"struct({', '.join(fields)}) AS {side}",
            f"{block_id} AS block_{side}",
            f"explode(sequence({block_id}, {end_block})) AS block_{other_side}",
        ).repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)
        for side, other_side, end_block in (
            ("a", "b", f"{num_blocks} - 1"),
            ("b", "a", "0"),
        )
    )
    pairs = left.join(right.hint("merge"), join_keys)
    return pairs.filter(f"block_a < block_b OR a.{id_col} < b.{id_col}").drop(
        "block_a", "block_b"
    )
