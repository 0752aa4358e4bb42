"""Tests for text statistics and frequent-line removal."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import row_multiset
from tests.llm.corpus import assert_matches_sql, documents, generate_text
from threadmill.llm.quality import remove_frequent_lines, with_text_statistics
from threadmill.llm.queries import quality_verdicts


def test_quality_verdicts_match_sql(spark, corpus):
    assert_matches_sql(quality_verdicts, spark, corpus)


def test_text_statistics_match_expected_values(spark):
    distinct_words = " ".join(f"w{i:05}" for i in range(60_000))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "a a": (2, 2, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c\n \nx <é>\n \na b c\na b c ": (11, 13, 2, 1, 9, True),
        f"{distinct_words} w00007 w00008 w00009": (60_003, 360_018, 0, 0, 6, False),
        f"{distinct_words}\n{distinct_words}": (120_000, 720_000, 0, 1, 120_000, True),
    }
    stats_df = with_text_statistics(documents(spark, enumerate(expected))).orderBy(
        "doc_id"
    )
    assert [row[4:] for row in stats_df.collect()] == [*expected.values()]


def test_removes_frequent_lines_per_host(spark):
    rows = [
        (1, "Main menu\n\nfirst story", "a"),
        (2, "other text\nMAIN  menu\r\nmain menu", "a"),
        (None, "main menu\nx", "a"),
        (4, "main menu\nelsewhere", "b"),
        *[(5, "a popular\ntext", "a"), (6, "a popular\ntext", "a")] * 3,
        *((7 + n, f"sign in\npage {n}", None) for n in (0, 0, 1, 2)),
        (10, None, "a"),
    ]
    docs = documents(spark, [(doc_id, text, None, host) for doc_id, text, host in rows])
    cleaned_df = remove_frequent_lines(docs, max_documents=2).drop(
        "text", "lang", "source"
    )
    assert row_multiset(cleaned_df) == row_multiset(
        [
            (1, "\nfirst story", 1, 10 / 18, False),
            (2, "other text", 2, 9 / 25, False),
            (None, "x", 1, 1 / 9, True),
            (4, "main menu\nelsewhere", 0, 1.0, False),
            *((doc_id, "a popular\ntext", 0, 1.0, False) for doc_id in (5, 6) * 3),
            *((7 + n, f"page {n}", 1, 5 / 11, False) for n in (0, 0, 1, 2)),
            (10, None, 0, 1.0, False),
        ]
    )
    cleaned_by_share_df = remove_frequent_lines(docs, max_documents=2, max_share=0.7)
    assert {
        row.doc_id
        for row in cleaned_by_share_df.filter("n_removed_lines > 0").collect()
    } == {7, 8, 9}


def test_template_page_verdicts_are_independent_of_host_size(spark, tmp_path):
    rng = random.Random(1)
    template = "\n".join(generate_text(rng, 20) for _ in range(4))
    pages = [f"{template}\n{generate_text(rng, 20)}" for _ in range(100)]
    texts = [*pages, *pages, *(f"unrelated {i}" for i in range(100_000))]
    hosts = ["small"] * 100 + ["large"] * 100_100
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "source": hosts})
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(pa.table({"page_id": [0], "url": [""]}), tmp_path / "pages.parquet")

    affected_df = quality_verdicts(spark, str(tmp_path)).filter(
        "doc_id < 200 OR n_removed_lines > 0"
    )
    verdicts = affected_df.orderBy("doc_id").drop("doc_id").collect()
    assert verdicts[:100] == verdicts[100:]
    assert {(v.base_failed, v.n_removed_lines, v.kept) for v in verdicts} == {
        (False, 4, False)
    }
    assert_matches_sql(quality_verdicts, spark, tmp_path)
