"""Tests for exact deduplication."""

import re

from pyspark.sql import functions as F

from tests.helpers import row_multiset
from tests.llm.corpus import assert_matches_sql, documents, generate_document_rows
from threadmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from threadmill.llm.queries import exact_duplicate_groups, read_documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_duplicate_groups_match_sql(spark, corpus):
    assert_matches_sql(exact_duplicate_groups, spark, corpus)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, generate_document_rows(), partitions=7)
    weak_hash_df = find_exact_duplicates(
        docs, salts=3, digest=lambda content: F.length(content) % 50
    )
    assert row_multiset(weak_hash_df.select(RESULT_COLUMNS)) == row_multiset(
        find_exact_duplicates(docs).select(RESULT_COLUMNS)
    )


def test_handles_ties_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (3, "a b"),
        (4, "a\tb"),
        (None, "ab "),
        (6, None),
        (5, ""),
    ]
    docs = documents(spark, [*rows, (None, "alone")])
    assert row_multiset(
        find_exact_duplicates(docs).select(RESULT_COLUMNS)
    ) == row_multiset(
        [
            *((doc_id, 3, 5, doc_id == 3) for doc_id in (1, 3, 3, 4, None)),
            (5, 5, 2, True),
            (6, 5, 2, False),
            (None, None, 1, True),
        ]
    )
    deduplicated_df = drop_exact_duplicates(docs).select("doc_id", "text")
    assert row_multiset(deduplicated_df) == row_multiset(
        [(3, "a b"), (5, ""), (None, "alone")]
    )


def test_deduplication_shuffles_full_rows_once(spark, tangled, like_a_cluster, capsys):
    drop_exact_duplicates(read_documents(spark, tangled)).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*(?:first|text)#", capsys.readouterr().out))
        == 1
    )
