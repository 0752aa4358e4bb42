"""Tests for the corpus pipeline and for behaviour shared by its stages and the other operators."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import documents, generate_document_rows, split_words
from threadmill.llm import queries, tables
from threadmill.llm.bpe import Codec, encode_documents
from threadmill.llm.language_id import identify_languages, train_language_model
from threadmill.llm.mixing import Marginal, mix
from threadmill.llm.quality import remove_frequent_lines, with_text_statistics
from threadmill.llm.sharding import assign_shards
from threadmill.llm.substring_dedup import remove_repeated_passages
from threadmill.llm.token_counts import length_histogram
from threadmill.llm.url_filter import apply_url_rules, build_blocklist_rules
from threadmill.session import map_concurrently

# Column names that collide with the operators' own columns or that require quoting.
CONFLICTING_COLUMNS = (
    "identity _identity salt digest content rank kept count fingerprint leader guess score draw "
    "priority cell size chance probability n_tokens token_ids words page gone n_words block Shard "
    "slot row_number host rule a.b"
).split()

OPERATORS = {
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "histogram": lambda docs: length_histogram(docs, F.length("text")),
    "quality": lambda docs: remove_frequent_lines(
        with_text_statistics(docs), max_documents=2
    ),
    "mix": lambda docs: mix(docs, [Marginal(F.col("source"))]),
    "urls": lambda docs: apply_url_rules(
        docs.withColumn("url", docs.text), build_blocklist_rules()
    ),
    "passages": lambda docs: remove_repeated_passages(docs).drop("spans"),
    "tokens": lambda docs: encode_documents(docs, Codec(docs)),
    "shards": lambda docs: assign_shards(docs, 3),
    **{
        name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "unused")
        for name, stage in corpus_pipeline.STAGES
    },
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name
):
    rows = generate_document_rows(count=50)
    base_df = documents(spark, [*rows, *rows[-5:], (None, None), (None, "no id", "en")])
    conflicting_df = base_df.select(
        *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS), "*"
    )
    inputs = [base_df, conflicting_df, documents(spark, [])]
    expected_df, result_df, empty_df = map_concurrently(spark, OPERATORS[name], inputs)
    assert (
        row_multiset(result_df.select(expected_df.columns))
        == row_multiset(expected_df)
        != row_multiset([])
    )
    assert empty_df.dtypes == expected_df.dtypes and not empty_df.collect()
    if expected_df.columns == base_df.columns:
        assert result_df.columns == conflicting_df.columns
        assert {row[: len(CONFLICTING_COLUMNS)] for row in result_df.collect()} == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_each_stage_consumes_previous_stage_output(spark, tangled):
    docs = queries.read_documents(spark, tangled)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = row_multiset(docs)
        docs = tables.store(stage(spark, docs, str(tangled)))
        stage_outputs.append(row_multiset(docs))
        assert stage_outputs[-1] and stage_outputs[-1] < input_rows
    identified, deduplicated, _, mixed = (
        [row[:2] for row in rows] for rows in stage_outputs
    )
    assert all(any(map(str.isalpha, text)) for _, text in identified)
    normalized_texts = ["".join(split_words(text)) for _, text in deduplicated]
    assert sorted(normalized_texts) == sorted(
        {"".join(split_words(text)) for _, text in identified}
    )
    encoded = corpus_pipeline.run(spark, str(tangled)).collect()
    assert sorted(row.doc_id for row in encoded) == sorted(
        doc_id for doc_id, _ in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.quality_verdicts, queries.mixture]
)
def test_native_queries_do_not_run_python_on_executors(
    spark, tangled, monkeypatch, capsys, query
):
    materialize = tables.materialize
    monkeypatch.setattr(
        tables, "materialize", lambda df: df.explain() or materialize(df)
    )
    query(spark, str(tangled)).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )


def test_skewed_join_key_is_spread_across_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(0, 1600, 1, 16).selectExpr("IF(id < 1590, 1, id) AS key")
    joined_df = tables.look_up(
        skewed_df,
        create_dataframe(spark, "key long, value int", [(1, 5)]),
        ["key"],
        "left",
    )
    assert row_multiset(joined_df.select("value")) == {(5,): 1590, (None,): 10}
    assert (
        max(row_multiset(joined_df.select(F.spark_partition_id(), "value")).values())
        < 1200
    )
