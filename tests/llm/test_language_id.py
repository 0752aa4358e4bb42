"""Tests for the string kernel and the language classifier."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import SYLLABLES, documents, generate_text
from threadmill.llm import language_id
from threadmill.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from threadmill.llm.queries import language_predictions, read_documents
from threadmill.llm.string_kernel import KernelClassifier, NgramIndex


def reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        normalized = "".join(
            c if c.isalpha() or not c.isascii() else " " for c in text.lower()
        )
        data = f" {' '.join(normalized.split())} ".encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    left = [*map(extract_ngrams, left_texts)]
    right = [*map(extract_ngrams, right_texts)]
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


@pytest.mark.parametrize("bytes_at_once", [97, 1 << 20])
def test_scores_match_reference_kernel_ridge_regression(monkeypatch, bytes_at_once):
    monkeypatch.setattr("threadmill.llm.string_kernel._BYTES_AT_ONCE", bytes_at_once)
    rng, labels = random.Random(0), [*SYLLABLES] * 5
    train_texts = [generate_text(rng, rng.randint(1, 30), lang) for lang in labels]
    test_texts = [
        "",
        "A\0b, c!",
        "Ü",
        *(generate_text(rng, 3000, lang) for lang in SYLLABLES),
    ]
    landmarks = NgramIndex.of(pa.array(train_texts))
    test_index = NgramIndex.of(pa.array(test_texts))
    assert np.allclose(
        test_index.kernel(landmarks), reference_kernel(test_texts, train_texts)
    )

    model = KernelClassifier.fit(
        landmarks, landmarks.kernel(landmarks), labels, ridge=0.1
    )
    targets = np.array(labels)[:, None] == model.labels
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    assert np.allclose(
        model.scores(test_index),
        reference_kernel(test_texts, train_texts) @ dual_coef,
        atol=1e-4,
    )


def test_held_out_accuracy(spark, corpus):
    docs_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(corpus / "documents.parquet").to_pylist()
    }
    predictions = language_predictions(spark, str(corpus)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    is_correct = []
    for row in predictions:
        text = docs_by_id[row.doc_id]["text"] or ""
        lang = docs_by_id[row.doc_id]["lang"]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, text)))
            == (row.score == 0)
        )
        assert 0 <= row.score <= 1
        if row.held_out and lang and len(text) > 50:
            is_correct.append(row.lang_pred == lang)
    assert len(is_correct) > 10 and np.mean(is_correct) >= 0.95


def test_predictions_ignore_held_out_labels_source_and_partitioning(
    spark, tangled, tmp_path
):
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    modified_df = read_documents(spark, tangled).withColumns(
        {"lang": masked_lang, "source": F.lit("")}
    )
    modified_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert row_multiset(language_predictions(spark, tmp_path)) == row_multiset(
        language_predictions(spark, tangled)
    )


def test_only_unidentified_texts_are_dropped(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    unlabelled = [(None, generate_text(rng, 50_000, "fr"), None)] * 2
    multilingual_text = " ".join(generate_text(rng, 60, lang) for lang in SYLLABLES)
    docs = documents(
        spark,
        [*rows, *unlabelled, (900, None, "en"), (901, "1 2"), (902, multilingual_text)],
    )
    model = train_language_model(docs, sample_size=80, landmarks=24)
    assert row_multiset(drop_unidentified(docs, model).drop("source")) == row_multiset(
        [*rows, *unlabelled]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words"), (2, "3")])
    model = train_language_model(docs)
    predictions_df = identify_languages(docs, model).select("lang_pred", "score")
    assert row_multiset(predictions_df) == row_multiset([("und", 0.0)] * 2)
    assert [row.doc_id for row in drop_unidentified(docs, model).collect()] == [1]


def test_duplicate_texts_do_not_change_model(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 30, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    duplicates = [(1000 + n, *rows[0][1:]) for n in range(3000)]
    baseline_model, model_with_duplicates = (
        train_language_model(documents(spark, train_rows), sample_size=60, landmarks=20)
        for train_rows in (rows, rows + duplicates)
    )
    assert baseline_model.weights.tolist() == model_with_duplicates.weights.tolist()


def count_landmarks(spark, lengths_by_lang, n_landmarks):
    """Count the selected landmarks by (language, length), given each language's text lengths."""
    rows = [
        (lang, f"{lang} {rank}".ljust(length), float(rank))
        for lang, lengths in lengths_by_lang.items()
        for rank, length in enumerate(lengths)
    ]
    sample_df = create_dataframe(
        spark, "lang string, text string, priority double", rows
    )
    landmarks = language_id._select_landmarks(sample_df, n_landmarks).to_pylist()
    return Counter((text[:2], len(text)) for text in landmarks)


def test_language_with_only_long_texts_gets_its_landmark_quota(spark):
    lengths_by_lang = {
        "de": [9000, 50] * 20,
        "en": [50] * 20,
        "fr": [5000] * 20,
        "ru": [50],
    }
    expected = {("de", 50): 4, ("en", 50): 4, ("fr", 5000): 4, ("ru", 50): 1}
    assert count_landmarks(spark, lengths_by_lang, 13) == expected


def test_oversized_texts_do_not_reduce_landmarks_for_other_languages(spark):
    lengths_by_lang = {
        "de": [5 << 20] * 2,
        "en": [50] * 20,
        "fr": [5 << 20],
        "ru": [5000] * 20,
    }
    expected = {("de", 5 << 20): 1, ("en", 50): 5, ("fr", 5 << 20): 1, ("ru", 5000): 5}
    assert count_landmarks(spark, lengths_by_lang, 13) == expected
