"""Skew-tolerant window functions over each key's preceding and following events.

A window partitioned by key sorts all of a key's rows in one task. Here, hot keys (the few with a
large share of the rows) are also range-partitioned into slices by ``seq``. Each slice starts with
an extra seed row that aggregates the preceding slices, so the results match an ordinary window
exactly. All other keys use the ordinary window, and the rows are shuffled once either way.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import get_shuffle_partitions
from threadmill.sources.scratch import materialize

# Sentinel ``seq`` values for rows that predate every log, and for events that never occur.
MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1

_SLICES_PER_PARTITION = 4
_SAMPLE_ROWS_PER_SLICE = 25

# More partitions would need a larger frequent-items sketch than Spark allows.
_MAX_PARTITIONS = 60_000


@dataclass(frozen=True)
class Timeline:
    """A partitioning that balances events across tasks, ordered by ``seq`` within ``keys``."""

    keys: tuple[str, ...]
    hot_key_hashes: tuple[int, ...] = ()
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(cls, events: DataFrame, *keys: str) -> Timeline:
        """Estimate the hot keys and slice boundaries from a sample of bounded size.

        They affect only load balancing, never the result, so ``events`` may be a cheap
        approximation of the actual rows, such as the raw log.
        """
        num_partitions = min(
            get_shuffle_partitions(events.sparkSession), _MAX_PARTITIONS
        )
        num_slices = _SLICES_PER_PARTITION * num_partitions
        sample_fraction = min(
            1.0, num_slices * _SAMPLE_ROWS_PER_SLICE / max(1, events.count())
        )
        sample = events.select(F.xxhash64(*keys).alias("key_hash"), "seq").sample(
            sample_fraction, seed=0
        )
        sample_size, frequent_keys, quantiles = sample.agg(
            F.count("*"),
            F.expr(f"approx_top_k(key_hash, {2 * num_partitions}, {4 * num_slices})"),
            F.percentile_approx(
                "seq", [i / num_slices for i in range(1, num_slices)], 4 * num_slices
            ),
        ).first()
        hot_key_threshold = max(
            sample_size / (2 * num_partitions), num_slices * sample_fraction
        )
        hot_key_hashes = tuple(
            key_hash for key_hash, count in frequent_keys if count >= hot_key_threshold
        )
        return cls(
            keys, hot_key_hashes, tuple(sorted({float(seq) for seq in quantiles or ()}))
        )

    def staged(self, events: DataFrame) -> DataFrame:
        """Materialize ``events`` if there are hot keys, to avoid computing them twice per scan."""
        return materialize(events) if self.hot_key_hashes else events

    def previous(
        self, events: DataFrame, values: Mapping[str, Column], tie: str | None = None
    ) -> DataFrame:
        """For each entry in ``values``, add its last non-null value in the key's earlier events.

        ``tie`` names the tiebreaker column for events with the same key and ``seq``.
        """
        return self._scan(events, values, _latest_in_slice, _latest_in_window, tie)

    def following(self, events: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """For each entry in ``values``, add its first non-null value in the key's later events."""
        return self._scan(
            events, values, _latest_in_slice, _latest_in_window, backwards=True
        )

    def sum_before(
        self, events: DataFrame, values: Mapping[str, Column], tie: str | None = None
    ) -> DataFrame:
        """For each entry in ``values``, add its sum over the key's earlier events; null if none."""
        return self._scan(events, values, lambda name, _: F.sum(name), F.sum, tie)

    def _scan(
        self,
        events: DataFrame,
        values: Mapping[str, Column],
        slice_agg: Callable[[str, Column], Column],
        window_agg: Callable[[str], Column],
        tie: str | None = None,
        backwards: bool = False,
    ) -> DataFrame:
        df = events.withColumns(dict(values))
        order = [
            F.bitwise_not("seq") if backwards else F.col("seq"),
            *([tie] if tie else []),
        ]
        partition_columns = list(self.keys)
        if self.hot_key_hashes:
            df = self._with_slice(df, backwards)
            aggregates = {name: slice_agg(name, F.struct(*order)) for name in values}
            seed_rows = self._slice_openers(df, aggregates, window_agg)
            df = df.unionByName(seed_rows, allowMissingColumns=True)
            partition_columns.append("_slice")
        preceding_window = Window.partitionBy(partition_columns).orderBy(order)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        scanned = df.withColumns(
            {name: window_agg(name).over(preceding_window) for name in values}
        )
        return scanned.filter("seq IS NOT NULL").drop("_slice")

    def _with_slice(self, df: DataFrame, backwards: bool) -> DataFrame:
        """Add ``_slice``: the slice index in scan order for hot keys, and null for other keys."""
        splits = [-math.inf, *self.cuts, math.inf]
        sliced = Bucketizer(
            splits=splits, inputCol="seq", outputCol="_slice"
        ).transform(df)
        slice_index = F.col("_slice").cast("int")
        is_hot = F.xxhash64(*self.keys).isin(*self.hot_key_hashes)
        return sliced.withColumn(
            "_slice",
            F.when(is_hot, len(self.cuts) - slice_index if backwards else slice_index),
        )

    def _slice_openers(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        window_agg: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate prior slices into a seed row per hot key and slice. Its null seq sorts first."""
        has_value = reduce(
            operator.or_, (F.col(name).isNotNull() for name in aggregates)
        )
        per_slice = (
            df.filter(F.col("_slice").isNotNull() & has_value)
            .groupBy(*self.keys, "_slice")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        cumulative = per_slice.withColumns(
            {
                **{name: window_agg(name).over(slice_window) for name in aggregates},
                "_until": F.lead("_slice", 1, len(self.cuts)).over(slice_window),
            }
        )
        target_slices = F.explode(F.expr("sequence(_slice + 1, _until)"))
        return (
            cumulative.filter("_slice < _until")
            .withColumn("_slice", target_slices)
            .drop("_until")
        )


def _latest_in_slice(name: str, order: Column) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), order))


def _latest_in_window(name: str) -> Column:
    return F.last(name, ignorenulls=True)
