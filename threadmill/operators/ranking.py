"""Ranking rows without shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize

# Up to this threshold, Spark applies the per-group limit in each task before the window shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# ``monotonically_increasing_id`` puts the row index in this many low bits, the partition id above.
_INDEX_BITS = 33


def _validate_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"a ranking holds at least one row, not {size}")


def top(df: DataFrame, sort_order: Sequence[Column], size: int) -> DataFrame:
    """Return the top ``size`` rows by ``sort_order``, with a 1-based ``rank``."""
    _validate_size(size)
    top_df = df.orderBy(*sort_order).limit(size)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*sort_order)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_order: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with a 1-based ``rank``."""
    _validate_size(size)
    if size > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df.sparkSession.conf.set(_WINDOW_GROUP_LIMIT_CONF, size)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= size)


def with_position(
    df: DataFrame, sort_order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number by ``sort_order``, which must have no ties.

    Rows are range-partitioned, indexed within each partition and materialized. Only one count
    per partition is collected, to compute the partition offsets.
    """
    indexed_df = materialize(
        df.orderBy(*sort_order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        output_col, partition_offset + F.col(output_col) % 2**_INDEX_BITS
    )
