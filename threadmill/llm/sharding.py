"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadmill.llm.shipping import ship_library
from threadmill.llm.tables import COMPACT_WRITE_CONFIG
from threadmill.operators.ranking import with_position
from threadmill.session import overridden

_ROUNDS = 8
# The shifts and multipliers of the SplitMix64 finalizer.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)`` that is computed independently for each index.

    A Feistel network permutes the smallest even power of two that covers ``size``. Out-of-range
    results are mapped back into range by cycle walking, in fewer than four steps on average.
    """

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, range(_ROUNDS)))

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, range(_ROUNDS)[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_idx in rounds:
            mixed = right + np.uint64(
                xxh64_intdigest(f"{self.seed}/{round_idx}".encode())
            )
            for shift, multiplier in _MIXING_STEPS:
                mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
            left, right = right, left ^ (mixed & mask)
        return (right << half_bits) | left


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each document's ``row_number``, and its ``shard`` and ``slot`` in shuffled order.

    Rows are numbered from 0 by id. ``FeistelPermutation(row_count, seed)`` maps each row to a
    position p, which is slot ``p // shards`` of shard ``p % shards``. Shard sizes therefore differ
    by at most one row, slots are contiguous, and the result is independent of input partitioning.

    Every row gets a unique position, even if it has no text. Null ids are numbered first, ties
    are broken by text hash, and rows with the same id and text are interchangeable.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(docs.sparkSession)
    # The partition id is only a salt, so the sort can spread heavily duplicated rows across tasks.
    sort_keys = [F.col("doc_id"), F.xxhash64("text"), F.spark_partition_id()]
    with overridden(docs.sparkSession, COMPACT_WRITE_CONFIG):
        numbered_df = with_position(docs, sort_keys, "row_number")
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute_indices(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(indices.to_numpy()))

    row_idx = F.col("row_number") - 1
    position = permute_indices(row_idx)
    return numbered_df.withColumns(
        {
            "row_number": row_idx,
            "shard": (position % shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(shards)),
        }
    )


def write_shards(
    docs: DataFrame, output_path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Write the result of ``assign_shards`` to the new directory ``output_path`` and read it back.

    Each shard is a ``shard=N`` partition whose rows are in slot order when its files are read in
    name order. A large shard is written by multiple tasks.
    """
    spark = docs.sparkSession
    sharded_df = assign_shards(docs, shards, seed)
    with overridden(spark, COMPACT_WRITE_CONFIG):
        sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            output_path
        )
    return spark.read.schema(sharded_df.schema).parquet(output_path)
