"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Partition the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is
a segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). Short chains,
with an error budget of 0 or 1, provide the keys that Spark uses to bucket the fingerprints. Longer
chains prune the candidate pairs in each bucket before the full distance is computed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.frames import union_all
from threadmill.llm.arrays import run_starts
from threadmill.llm.shipping import ship_library
from threadmill.llm.tables import look_up, store

MAX_DISTANCE = 7

_ALL_BITS = 2**64 - 1
_BUCKET_KEYS = ["probe", "key"]


@dataclass(frozen=True)
class Probes:
    """Bitmasks for generating and pruning candidate pairs over a set of rings.

    A ring is a mask of the bits in which two fingerprints may differ. Probe i belongs to
    ``rings[i]`` and requires a match on the bits in ``equal[i]``. ``chains[i, l]`` masks its chain
    of l + 1 segments, in which at most ``budgets[l]`` bits may differ.
    """

    rings: np.ndarray
    equal: np.ndarray
    chains: np.ndarray
    budgets: list[int]

    @classmethod
    def of(cls, rings: list[int], distance: int) -> Probes:
        n_segments = _segment_count(distance)
        budgets = [length * distance // n_segments for length in range(1, n_segments)]
        probes = []
        for ring in (signed_ring & _ALL_BITS for signed_ring in rings):
            bits = [1 << bit for bit in range(64) if ring >> bit & 1]
            bounds = [
                len(bits) * index // n_segments for index in range(n_segments + 1)
            ]
            segments = [sum(bits[first:end]) for first, end in zip(bounds, bounds[1:])]
            for start in range(n_segments):
                chain = (segments[start:] + segments[:start])[:-1]
                prefix_mask = sum(
                    segment for segment, budget in zip(chain, budgets) if budget <= 1
                )
                # At most one segment with budget 1 can differ, so add a probe that excludes each.
                wildcards = [
                    segment for segment, budget in zip(chain, budgets) if budget == 1
                ] or [0]
                for segment in wildcards:
                    probes.append(
                        (
                            ring,
                            _ALL_BITS ^ ring | prefix_mask ^ segment,
                            [*accumulate(chain)],
                        )
                    )
        return cls(*(np.array(column, np.uint64) for column in zip(*probes)), budgets)

    def of_ring(self, ring: Column) -> Column:
        """Return an array of the ring's probes, each with its ``probe`` id and ``equal`` mask."""
        by_ring = defaultdict(list)
        signed_masks = zip(
            self.rings.view(np.int64).tolist(), self.equal.view(np.int64).tolist()
        )
        for probe, (ring_mask, equal_mask) in enumerate(signed_masks):
            by_ring[ring_mask].append({"probe": probe, "equal": equal_mask})
        schema = "map<string, array<struct<probe: int, equal: long>>>"
        return F.from_json(F.lit(json.dumps(by_ring)), schema)[ring.cast("string")]


def _segment_count(distance: int) -> int:
    return 2 * (distance + 1)


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return (``src``, ``dst``) edges that transitively link fingerprints within ``distance`` bits.

    The ``fingerprint`` column must be unique. Each bucket emits at most one edge per member.
    Buckets larger than ``max_bucket`` are split instead of searched, using a ring over the bits in
    which their members can still differ. Each split roughly halves those bits and loses no matches.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be 0 to {MAX_DISTANCE} bits")
    ship_library(fingerprints.sparkSession)
    pending = fingerprints.withColumn("ring", F.lit(-1).cast("long"))
    rings = [-1]
    edges = []
    while rings:
        probes = Probes.of(rings, distance)
        members = pending.select("fingerprint", F.inline(probes.of_ring(F.col("ring"))))
        members = members.selectExpr(
            "probe", "fingerprint & equal AS key", "fingerprint", "equal"
        )
        sizes = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), F.max("equal")
        )
        sizes = sizes.withColumn("ring", F.bitwise_not("max(equal)"))
        can_split = F.bit_count("ring") >= _segment_count(distance)
        oversized = store(
            sizes.filter(can_split & (sizes.size > max_bucket)).select(
                *_BUCKET_KEYS, "ring"
            )
        )
        members = look_up(members.drop("equal"), oversized, _BUCKET_KEYS, "left")
        buckets = (
            members.filter(F.isnull("ring")).drop("ring").repartition(*_BUCKET_KEYS)
        )
        sorted_buckets = buckets.sortWithinPartitions("key", "probe", "fingerprint")
        edges.append(
            sorted_buckets.mapInArrow(
                partial(_search_buckets, probes, distance), "src long, dst long"
            )
        )
        pending = (
            members.filter(F.isnotnull("ring")).select("fingerprint", "ring").distinct()
        )
        rings = [row.ring for row in oversized.select("ring").distinct().collect()]
        pending = store(pending) if rings else pending
    return store(union_all(edges).distinct())


def _search_buckets(
    probes: Probes, distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for probe_ids, keys, fingerprints in _iter_complete_buckets(batches):
        left, right = _find_close_pairs(
            probes, distance, probe_ids, keys, fingerprints.view(np.uint64)
        )
        roots = _find_component_roots(len(fingerprints), left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"src": fingerprints[non_roots], "dst": fingerprints[roots[non_roots]]}
        )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted probe ids, keys and fingerprints in chunks aligned to bucket boundaries."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")],
            ]
        )
        last_bucket_start = run_starts(rows[0], rows[1]).max(initial=0)
        yield rows[:, :last_bucket_start]
        carryover = rows[:, last_bucket_start:]
    yield carryover


def _find_close_pairs(
    probes: Probes,
    distance: int,
    probe_ids: np.ndarray,
    keys: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return index pairs within each bucket that pass the chain filters and full distance check."""
    bounds = np.append(run_starts(probe_ids, keys), len(keys))
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(keys))
    offset = 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        left = rows
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        for chain_idx, budget in enumerate(probes.budgets):
            if budget:
                in_budget = (
                    np.bitwise_count(
                        diff_bits & probes.chains[probe_ids[left], chain_idx]
                    )
                    <= budget
                )
                left = left[in_budget]
                diff_bits = diff_bits[in_budget]
        left = left[np.bitwise_count(diff_bits) <= distance]
        pairs.append(np.stack([left, left + offset]))
        offset += 1
    return np.hstack(pairs)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
