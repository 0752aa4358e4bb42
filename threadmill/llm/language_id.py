"""Language identification using a string-kernel classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.arrays import iter_text_chunks
from threadmill.llm.shipping import ship_library
from threadmill.llm.string_kernel import KernelClassifier, NgramIndex
from threadmill.llm.tables import look_up, store, unique_column_name

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_CHUNK_BYTES, _CHUNK_ROWS = 1 << 17, 256
# Preferred maximum size of a landmark text, and the soft limit on the total size of all landmarks.
_LANDMARK_BYTES = 4096
_ALL_LANDMARK_BYTES = 4 << 20
_TRAINING_TASKS = 8


def train_language_model(
    docs: DataFrame, sample_size: int = 6000, landmarks: int = 384, ridge: float = 0.1
) -> KernelClassifier:
    """Train a model to predict ``lang`` from ``text`` on at most ``sample_size`` full documents.

    The sample and its ``landmarks`` are selected by hash and balanced across languages. The number
    of languages must not exceed ``landmarks``. Texts are deduplicated so that copies do not
    displace other examples. Rows with a null language or no letters are ignored; if no rows
    remain, the model has no labels.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sample = store(_balanced_sample(docs, sample_size, max_languages=landmarks))
    index = NgramIndex.of(_select_landmarks(sample, landmarks))
    index_bc = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<float>")
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            yield pa.array(
                [*NgramIndex.of(texts).kernel(index_bc.value)], pa.list_(pa.float32())
            )

    repartitioned = sample.repartition(_TRAINING_TASKS)
    rows = repartitioned.select(
        "priority", "lang", kernel_udf("text").alias("kernel")
    ).toArrow()
    rows = rows.sort_by([("priority", "ascending"), ("lang", "ascending")])
    kernel = (
        pc.list_flatten(rows["kernel"]).to_numpy().reshape(len(rows), len(index.scales))
    )
    return KernelClassifier.fit(index, kernel, rows["lang"].to_pylist(), ridge)


def identify_languages(docs: DataFrame, model: KernelClassifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, normalized over all positive regression outputs.

    Predictions use the full text and no other column. Null texts, texts without letters, and all
    texts if the model has no labels get ``und`` with score 0. Ties go to the language that sorts
    first.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: KernelClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where ``identify_languages`` detects a language scoring at least ``min_score``.

    A model with no labels cannot score texts, so only those without letters are dropped.
    """
    if not model.labels:
        return docs.filter(F.col("text").rlike(_LETTER))
    pred_col = unique_column_name(docs, "guess")
    is_identified = (F.col(pred_col)["language"] != UNDETERMINED) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs.sparkSession, model))
        .filter(is_identified)
        .drop(pred_col)
    )


def _balanced_sample(docs: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample distinct labelled texts by ``priority``, their approximate hash rank per language."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    labelled = docs.filter(F.isnotnull("lang")).select(
        "lang", "text", uniform_hash.alias("draw")
    )
    counts = store(
        labelled.groupBy("lang").agg(F.count_distinct("draw").alias("count"))
    )
    n_languages = counts.count()
    if n_languages > max_languages:
        raise ValueError(f"{n_languages} languages need at least as many landmarks")
    priority = F.col("draw") * F.col("count")
    ranked = look_up(labelled, counts, ["lang"]).select(
        "lang", "text", priority.alias("priority")
    )
    candidates = ranked.filter(
        (ranked.priority * n_languages < size) & ranked.text.rlike(_LETTER)
    )
    return candidates.distinct().orderBy("priority", "lang").limit(size)


def _select_landmarks(sample: DataFrame, landmarks: int) -> pa.Array:
    """Select landmark texts round-robin across languages, preferring short texts.

    If the total size exceeds the limit, the languages using the most bytes drop their last
    landmarks. Every language keeps at least its first.
    """
    size = F.octet_length("text")
    frame = (Window.unboundedPreceding, Window.currentRow)
    sort_keys = [F.greatest(size, F.lit(_LANDMARK_BYTES)), "priority", "text"]
    lang_window = Window.partitionBy("lang").orderBy(*sort_keys).rowsBetween(*frame)
    ranked = sample.withColumns(
        {
            "turn": F.row_number().over(lang_window),
            "taken": F.sum(size).over(lang_window),
        }
    )
    cumulative_bytes = F.sum(size).over(
        Window.orderBy("taken", "lang").rowsBetween(*frame)
    )
    candidates = (
        ranked.orderBy("turn", "priority", "lang")
        .limit(landmarks)
        .withColumn("end", cumulative_bytes)
    )
    selected = candidates.filter(
        (candidates.turn == 1) | (candidates.end - size < _ALL_LANDMARK_BYTES)
    )
    return (
        selected.select("end", "text").toArrow().sort_by("end")["text"].combine_chunks()
    )


def _predict_language(spark: SparkSession, model: KernelClassifier) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    ship_library(spark)

    @F.arrow_udf("struct<language: string, score: double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            yield _classify_texts(model_bc.value, texts)

    return predict_udf("text")


def _classify_texts(model: KernelClassifier, texts: pa.Array) -> pa.StructArray:
    label_idx = np.full(len(texts), len(model.labels))
    scores = np.zeros(len(texts))
    if model.labels:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        raw_scores = model.scores(NgramIndex.of(texts))[has_letter].round(9)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        label_idx[has_letter] = raw_scores.argmax(axis=1)
        scores[has_letter] = (
            clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        ).round(6)
    languages = pa.array([*model.labels, UNDETERMINED]).take(label_idx)
    return pa.StructArray.from_arrays(
        [languages, pa.array(scores)], ["language", "score"]
    )
