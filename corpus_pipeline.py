"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return a subset of their input rows with the columns unchanged,
including any extra columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.bpe import Codec, encode_documents
from threadmill.llm.exact_dedup import drop_exact_duplicates
from threadmill.llm.language_id import drop_unidentified, train_language_model
from threadmill.llm.mixing import classify_topic, sample_mixture, tempered_marginals
from threadmill.llm.near_dedup import drop_near_duplicates
from threadmill.llm.queries import read_documents
from threadmill.sources.scratch import new_scratch_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or don't clearly match a labelled language.

    Documents with a null ``lang`` are classified like any other.
    """
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions.

    A null source or language is treated as its own category. Texts with no words are dropped.
    """
    return sample_mixture(docs, tempered_marginals(classify_topic(F.col("text"))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with checksums of the IDs and the decoded text.

    Null texts produce no tokens.
    """
    encoded_df = encode_documents(docs, Codec(docs))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet.

    A stage's temporary tables and the previous checkpoint are deleted once the stage's output
    has been written to the shared directory.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = new_scratch_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(folder.location)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.location)
        previous_folder = folder
    return docs
