"""Tests for relative Lempel-Ziv deduplication against a brute-force window lookup."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, spy_on
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    generate_text,
    generate_document_rows,
    split_words,
)
from threadmill.llm import relative_lz, substring_dedup
from threadmill.llm.queries import repeated_passages
from threadmill.llm.routing import RoutingTopology, unpack_packets
from threadmill.llm.shipping import ship_library
from threadmill.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    min_doc_ids = {}

    def get_ngrams(doc_id, words):
        starts = range(0 if doc_id is None else len(words) - window + 1)
        return [(pos, tuple(words[pos : pos + window])) for pos in starts]

    for doc_id, words in tokenized_docs:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            pos
            for pos, ngram in get_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def generate_random_texts(rng, count):
    return [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(count)]


def test_repeated_passages_match_sql(spark, corpus):
    assert_matches_sql(repeated_passages, spark, corpus)


@pytest.mark.parametrize("block_bytes", [300, 5000])
def test_small_blocks_match_reference_and_report_valid_spans(spark, block_bytes):
    rows = generate_document_rows(seed=3)
    result = remove_repeated_passages(documents(spark, rows), 13, block_bytes).collect()
    assert row_multiset(row[:4] for row in result) == row_multiset(
        reference_substring_dedup(rows, 13)
    )
    words = {doc_id: split_words(text) for doc_id, text, *_ in rows}
    for row in result:
        covered_positions = {
            start + offset for start, length, _ in row.spans for offset in range(length)
        }
        assert len(covered_positions) == row.n_removed
        for start, length, source_id in row.spans:
            assert length >= 13 and source_id < row.doc_id
            assert " ".join(words[row.doc_id][start:][:length]) in " ".join(
                words[source_id]
            )


@pytest.mark.parametrize("window", [1, 6])
def test_dense_overlaps_with_null_and_duplicate_ids(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.choice([None, *range(25)]), text)
        for text in generate_random_texts(rng, 80)
    ]
    rows += rows[:10]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=200
    )
    assert row_multiset(result_df.drop("spans")) == row_multiset(
        reference_substring_dedup(rows, window)
    )


def test_detects_window_spanning_factor_boundary(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "c d e"), (3, "a b c d e f")])
    last_doc = remove_repeated_passages(docs_df, window=3).filter("doc_id = 3").first()
    assert (last_doc.kept_text, [*map(tuple, last_doc.spans)]) == (
        "f",
        [(0, 4, 1), (2, 3, 2)],
    )


def test_deduplicates_many_excerpts_of_long_document(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 60_000)
    excerpts = [
        (n, long_text[rng.randrange(len(long_text)) :][:9000]) for n in range(1, 60)
    ]
    rows = [(0, long_text), *excerpts, (99, long_text)]
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    assert row_multiset(result_df.drop("spans")) == row_multiset(
        reference_substring_dedup(rows, 13)
    )


def test_passage_in_every_block_does_not_cause_skew(spark, monkeypatch):
    rows = [(n, generate_text(random.Random(0), 13)) for n in range(250)]

    def get_max_node_load(packets_df):
        loads = (
            packets_df.filter("length(keys) > 0")
            .groupBy("node")
            .sum("entries")
            .collect()
        )
        return max((load for _, load in loads), default=0)

    max_relay_loads = spy_on(
        monkeypatch, substring_dedup, "_answer_and_relay", get_max_node_load
    )
    result_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=len(rows[0][1])
    )
    assert row_multiset(result_df.drop("spans")) == row_multiset(
        reference_substring_dedup(rows, 13)
    )
    assert max_relay_loads == [16, 0]


def test_hash_collisions_do_not_create_false_factors(monkeypatch):
    texts = pa.array(generate_random_texts(random.Random(5), 12))

    def get_covered_positions():
        factors = relative_lz.WindowIndex(np.arange(12), texts, 5).long_factors(
            np.ones(12, bool)
        )
        return {
            start + offset for start, length, _ in factors for offset in range(length)
        }

    expected = get_covered_positions()
    monkeypatch.setattr(relative_lz, "xxh3_64_intdigest", len)
    assert expected and get_covered_positions() == expected


def test_routes_entries_to_many_nodes_with_bounded_fan_out(spark):
    topology = RoutingTopology.among(1000, max_base=12)
    entry_ids = np.arange(5000)
    fields = np.stack([topology.node_of(entry_ids << 32), entry_ids])
    sent = pa.table(topology.pack(777, fields, entry_ids.astype(np.uint64)))
    assert (topology.digits, len(sent)) == (3, 10) and np.bincount(fields[0]).max() < 20
    ship_library(spark)
    received = topology.forward(spark.createDataFrame(sent)).toArrow()
    (destinations, payloads), keys = unpack_packets(received)
    assert np.array_equal(
        np.repeat(received["node"], received["entries"]), destinations
    )
    assert np.array_equal(payloads, keys) and np.array_equal(
        np.sort(payloads), entry_ids
    )
