"""Tests for the Feistel permutation and shard assignment."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import row_multiset
from tests.llm.corpus import documents, generate_document_rows
from threadmill.llm.queries import shard_layout
from threadmill.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_001])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=size)
    indices = np.arange(size)
    permuted = permutation.apply(indices)
    assert np.array_equal(np.sort(permuted), indices)
    assert np.array_equal(permutation.invert(permuted), indices)


def test_large_permutation_is_uncorrelated_across_indices_and_seeds():
    indices = np.arange(20_000)
    permuted, reseeded = (
        FeistelPermutation(10**12 + 7, seed).apply(indices) for seed in (1, 2)
    )
    for a, b in (
        (indices, permuted),
        (permuted[1:], permuted[:-1]),
        (permuted, reseeded),
    ):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    assert np.ptp(np.bincount(permuted % 24)) < 200


def test_shards_are_balanced_and_slots_are_contiguous(spark, corpus, texts):
    rows = shard_layout(spark, str(corpus)).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded.items()
    ]
    assert row_multiset((*row[:4], row.grown_shard) for row in rows) == row_multiset(
        expected
    )
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(n, 24) for n in range(len(rows))]


def test_files_are_sorted_by_slot_regardless_of_input_partitioning(spark, tmp_path):
    rows = [
        *generate_document_rows(),
        *[(None, "no id"), (None, None), (7, "twice")] * 2,
    ]
    written_df = write_shards(
        documents(spark, rows, 5), str(tmp_path / "shards"), shards=4, seed=9
    )
    assigned_df = assign_shards(documents(spark, rows[::-1], 1), shards=4, seed=9)
    assert row_multiset(written_df.select(assigned_df.columns)) == row_multiset(
        assigned_df
    )
    for shard, row_count in Counter(row.shard for row in assigned_df.collect()).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(row_count))
