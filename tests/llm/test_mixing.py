"""Tests for raking token weights to target marginals and for weighted sampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import documents
from threadmill.llm import mixing
from threadmill.llm.mixing import Marginal, classify_topic, mix, sample_mixture


def test_expected_and_sampled_token_shares_match_three_marginals(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(12_000):
        source = rng.choices(["big", "mid", None], [6, 3, 2])[0]
        lang = rng.choices(["en", "de"], [5, 1] if source == "big" else [1, 1])[0]
        text = "word " * rng.randint(0, 30) + rng.choice(["Copyright", "end", "end"])
        rows.append((doc_id, text, lang, source))
    marginals = [
        Marginal(F.col("topic"), {"legal": 1, "general": 3}),
        Marginal(F.col("lang"), {"en": 0.6, "de": 0.4}),
        Marginal(F.col("source"), {"big": 2}),
    ]
    docs = documents(spark, rows).withColumn("topic", classify_topic(F.col("text")))
    mixed_pdf = mix(docs, marginals, token_share=0.4).toPandas()
    token_budget = 0.4 * mixed_pdf.n_tokens.sum()
    target_shares = {
        "topic": [0.75, 0.25],
        "lang": [0.4, 0.6],
        "source": [0.5, 0.25, 0.25],
    }
    for column, expected in target_shares.items():
        for weights, tolerance in (
            (mixed_pdf.probability, 1e-5),
            (mixed_pdf.kept, 0.03),
        ):
            token_counts = (
                (mixed_pdf.n_tokens * weights)
                .groupby(mixed_pdf[column], dropna=False)
                .sum()
            )
            assert np.allclose(token_counts / token_budget, expected, atol=tolerance)
    resampled_df = sample_mixture(docs.repartition(5), marginals, token_share=0.4)
    assert {row.doc_id for row in resampled_df.collect()} == set(
        mixed_pdf.doc_id[mixed_pdf.kept]
    )


@pytest.mark.parametrize("small_table_cells", [0, 100])
def test_probabilities_match_reference_raking(spark, monkeypatch, small_table_cells):
    monkeypatch.setattr(mixing, "_SMALL_TABLE_CELLS", small_table_cells)
    token_counts = np.array([[900, 100], [200, 300], [50, 450]])
    fitted = token_counts.astype(float)
    token_budget = 0.2 * token_counts.sum()
    for _ in range(200):
        fitted *= (token_budget / 3 / fitted.sum(axis=1))[:, None]
        fitted *= token_budget / 2 / fitted.sum(axis=0)
    rows = [(0, "", a, b, int(size)) for (a, b), size in np.ndenumerate(token_counts)]
    docs = create_dataframe(
        spark, "doc_id long, text string, a int, b int, size long", rows
    )
    mixed_df = mix(
        docs, [Marginal(F.col("a")), Marginal(F.col("b"))], 0.2, tokens=F.col("size")
    )
    probabilities = [row.probability for row in mixed_df.orderBy("a", "b").collect()]
    assert np.allclose(probabilities, (fitted / token_counts).ravel(), atol=1e-5)


def test_handles_rare_sources_zero_weights_and_empty_documents(spark):
    rows = [
        (1, "w " * 90, "big"),
        (2, "w w", "scarce"),
        (3, "w " * 8, "junk"),
        (4, None, "big"),
    ]
    docs = documents(
        spark, [(n, text, None, source) for n, text, source in [*rows, (5, "", "void")]]
    )
    mixed_df = mix(docs, [Marginal(F.col("source"), {"junk": 0})], token_share=0.36)
    assert row_multiset(mixed_df.select("doc_id", "probability")) == row_multiset(
        [(1, 0.2), (2, 1.0), (3, 0.0), (4, 0.0), (5, 0.0)]
    )
