"""Corpus queries with production settings, over a directory of ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.bpe import Codec, encode_documents
from threadmill.llm.exact_dedup import find_exact_duplicates
from threadmill.llm.language_id import identify_languages, train_language_model
from threadmill.llm.mixing import classify_topic, mix, tempered_marginals
from threadmill.llm.near_dedup import find_near_duplicates
from threadmill.llm.quality import remove_frequent_lines, with_text_statistics
from threadmill.llm.sharding import write_shards
from threadmill.llm.substring_dedup import remove_repeated_passages
from threadmill.llm.text import sha256, text_or_empty
from threadmill.llm.token_counts import length_histogram
from threadmill.llm.url_filter import (
    apply_url_rules,
    build_site_rules,
    build_blocklist_rules,
)
from threadmill.sources.scratch import new_scratch_folder

# Site-specific allow/block rules, keyed by host and path prefix.
SITE_VERDICTS = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw documents table from ``source``."""
    return spark.read.parquet(f"{source}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicates(
        read_documents(spark, source), shingle_words=3, max_distance=3
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(read_documents(spark, source))
    return groups.drop("identity").withColumnRenamed("digest", "text_sha256")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, source)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and totals after truncation."""
    docs = read_documents(spark, source)
    return length_histogram(
        docs, F.size(Codec(docs, tokenizer_file).encode(F.col("text")))
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters.

    A document fails if it is too short, too repetitive, or loses too much to frequent-line
    removal. The ``source`` column is used as its host.
    """
    quality_df = remove_frequent_lines(
        with_text_statistics(read_documents(spark, source))
    )
    return quality_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT (base_failed OR depleted) AS kept",
        "n_removed_lines",
        "share_left",
    )


def mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampling probability and whether it was selected.

    The sample targets half of the tokens, with tempered marginals.
    """
    docs = read_documents(spark, source).withColumn(
        "topic", classify_topic(F.col("text"))
    )
    mixed_df = mix(docs, tempered_marginals(F.col("topic")))
    return mixed_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to content rules."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    verdicts = apply_url_rules(
        pages, [*build_site_rules(SITE_VERDICTS), *build_blocklist_rules()]
    )
    rule = F.col("rule")
    site = F.when(rule.isin(*SITE_VERDICTS), rule).alias("rule")
    return verdicts.select(
        "page_id", "host", "path", site, "verdict", rule.alias("decided_by")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word sequences found in earlier documents, and return counts and checksums."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, source), window=13)
    checksum = sha256(F.col("kept_text")).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", checksum)


def token_digests(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_documents(spark, source)
    encoded_df = encode_documents(docs, Codec(docs, tokenizer_file))
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_layout(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count, and return the written layout."""
    target = target or new_scratch_folder(spark).location
    return write_shards(read_documents(spark, source), target, shards=24).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
