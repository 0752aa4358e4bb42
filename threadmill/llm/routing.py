"""Shuffle large numbers of small entries by batching them into packets, one per row.

A row per entry costs ten times the entry itself. Batching by destination avoids this, but degrades
to a row per entry once a task has as many destinations as entries. Destinations are therefore split
into a few digits, and each shuffle routes the entries by one digit, as in a radix sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from threadmill.llm.arrays import run_starts
from threadmill.session import get_shuffle_partitions

PACKET_SCHEMA = "node int, keys binary, fields binary, entries int"

# Shuffle partitions are sized for the text, and an index is about twice as large.
_TASKS_PER_PARTITION = 2
_EMPTY_KEYS = np.empty(0, np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RoutingTopology:
    """A set of routing nodes whose ids have ``digits`` digits in the given ``base``.

    An entry is one column of a matrix of integer fields, the first of which is its destination.
    It may also have an incompressible 64-bit key.
    """

    base: int
    digits: int

    @classmethod
    def among(cls, min_nodes: int, max_base: int) -> RoutingTopology:
        """Build a topology of at least ``min_nodes``, minimizing shuffles for ``max_base``."""
        digits = next(digits for digits in count(1) if max_base**digits >= min_nodes)
        return cls(next(base for base in count(1) if base**digits >= min_nodes), digits)

    @property
    def nodes(self) -> int:
        return self.base**self.digits

    def node_of(self, values: np.ndarray) -> np.ndarray:
        """Hash arbitrary 64-bit values uniformly to node ids."""
        hashes = values.astype(np.uint64) * _HASH_MULTIPLIER
        return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 24).astype(
            np.int64
        ) % self.nodes

    def pack(
        self,
        current_node: int,
        fields: np.ndarray,
        keys: np.ndarray = _EMPTY_KEYS,
        digit: int = 0,
    ) -> pa.RecordBatch:
        """Pack entries into ``PACKET_SCHEMA`` rows, routed from ``current_node`` by ``digit``."""
        modulus = self.base ** (digit + 1)
        nodes = current_node // modulus * modulus + fields[0] % modulus
        order = np.argsort(nodes, kind="stable")
        nodes, fields, keys = nodes[order], fields[:, order], keys[order[: len(keys)]]
        bounds = np.append(run_starts(nodes), len(nodes))
        parts = [*map(slice, bounds, bounds[1:])]
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = (
            compressor.compress(_encode_byte_planes(fields[:, part])) for part in parts
        )
        return pa.record_batch(
            {
                "node": nodes[bounds[:-1]].astype(np.int32),
                "keys": pa.array((keys[part].tobytes() for part in parts), pa.binary()),
                "fields": pa.array(payloads, pa.binary()),
                "entries": np.diff(bounds).astype(np.int32),
            }
        )

    def forward(self, packets: DataFrame) -> DataFrame:
        """Route newly built ``packets`` through the remaining hops to their destination nodes."""
        for digit in range(1, self.digits):
            packets = self._relay(packets, digit)
        return packets

    def _relay(self, packets: DataFrame, digit: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            return pa.table(
                self.pack(group["node"][0].as_py(), *unpack_packets(group), digit)
            )

        return group_round_robin(packets, "node").applyInArrow(repack, PACKET_SCHEMA)


def group_round_robin(df: DataFrame, id_col: str, *keys: str) -> GroupedData:
    """Group ``df``, assigning groups to tasks round-robin by the consecutive ids in ``id_col``.

    Only a few groups fit in a task, and hash partitioning would give some tasks 3x their share.
    """
    n_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(n_tasks, id_col).groupBy(id_col, *keys)


def _encode_byte_planes(fields: np.ndarray) -> bytes:
    """Delta-encode ``fields`` and group the bytes by significance to improve compression."""
    return np.diff(fields, prepend=0).ravel().view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the fields and keys of all entries in ``packets``."""
    decompressor = zstandard.ZstdDecompressor()
    fields = []
    for payload, n_entries in zip(
        packets["fields"].to_pylist(), packets["entries"].to_pylist()
    ):
        planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            8, -1
        )
        fields.append(
            planes.T.ravel().view(np.int64).reshape(-1, n_entries).cumsum(axis=1)
        )
    return np.hstack(fields), np.frombuffer(
        b"".join(packets["keys"].to_pylist()), np.uint64
    )
