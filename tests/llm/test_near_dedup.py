"""Tests for SimHash fingerprints and pigeonring search against a brute-force reference."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import documents, generate_text, split_words
from threadmill.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from threadmill.llm.pigeonring import Probes, find_spanning_edges
from threadmill.llm.queries import near_duplicate_groups

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWER_TABLE))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_near_duplicate_groups_match_brute_force(spark, corpus, texts, tangled):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_components(
        fingerprints.values(), reference_close_pairs(set(fingerprints.values()), 3)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert corpus != tangled or any(
        len(component) > 1 for component in components.values()
    )
    assert row_multiset(near_duplicate_groups(spark, str(corpus))) == row_multiset(
        expected
    )


def test_simhash_does_not_truncate_long_text():
    text = generate_text(random.Random(1), 70_000)
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_probes_and_chain_filters_cover_all_three_bit_differences():
    probes = Probes.of([-1], 3)
    xor_masks = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    xor_masks = np.array(xor_masks, np.uint64)[:, None]
    passes_chains = (
        np.bitwise_count(xor_masks[:, :, None] & probes.chains) <= probes.budgets
    ).all(axis=2)
    same_bucket = xor_masks & probes.equal == 0
    assert (same_bucket & passes_chains).any(axis=1).all()
    assert (same_bucket & ~passes_chains).any()


@pytest.mark.parametrize(
    "distance, max_bucket", [(3, 512), (3, 6), (1, 4), (5, 40), (0, 4)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, max_bucket):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        bit_masks = [1 << bit for bit in rng.sample(range(28), 18)]
        fingerprints |= {
            centre ^ sum(rng.sample(bit_masks, rng.randint(0, 6))) for _ in range(70)
        }
    fingerprints_df = create_dataframe(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_spanning_edges(fingerprints_df, distance, max_bucket).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, distance)
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (2, "A b c"),
        (2, "A b c"),
        (None, "a B c"),
        (4, None),
        (3, " "),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    assert row_multiset(
        find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    ) == row_multiset(
        [
            *[(2, 2, True)] * 2,
            (None, 2, False),
            (4, 3, False),
            (3, 3, True),
            (None, None, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert row_multiset(deduplicated_df) == row_multiset(
        [(2, "A b c"), (3, " "), (None, "alone")]
    )
