"""Near-duplicate detection using SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadmill.llm.pigeonring import find_spanning_edges
from threadmill.llm.shipping import ship_library
from threadmill.llm.tables import identity, select_kept_documents, salted_join, store
from threadmill.operators.graphs import connected_components

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the connected component), ``kept`` (true for the document with that id), and the row's
    ``identity``. Fingerprints are deduplicated before the search, and ``max_bucket`` limits the
    work per task without changing the result.

    Null and blank texts have fingerprint 0 and are matched normally. A null id is kept only if all
    ids in its component are null, in which case ``component_id`` is null. Duplicate rows get the
    same result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.binary()))
        return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())

    fingerprints = store(
        docs.select(identity(), simhash_udf("text")).toDF("identity", "fingerprint")
    )
    groups = store(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("leader"))
    )
    edges = find_spanning_edges(groups.select("fingerprint"), max_distance, max_bucket)
    return salted_join(
        fingerprints, _find_component_representatives(groups, edges), ["fingerprint"]
    ).select(
        "identity.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("identity") == F.col("leader")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return exactly one row per duplicate group, as selected by ``find_near_duplicates``."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _find_component_representatives(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` in ``groups`` to the minimum ``leader`` in its component."""
    min_leader = F.min("leader").alias("leader")
    members = store(connected_components(edges).withColumnRenamed("id", "fingerprint"))
    representatives = (
        members.join(groups, "fingerprint").groupBy("component").agg(min_leader)
    )
    linked = salted_join(members, representatives, ["component"]).drop("component")
    return groups.unionByName(linked).groupBy("fingerprint").agg(min_leader)
