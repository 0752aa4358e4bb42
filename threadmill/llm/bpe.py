"""BPE encoding and decoding, using a precomputed lexicon of the corpus's most frequent words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    TokenizedTexts,
    iter_text_chunks,
    cuts,
    sizes_to_offsets,
    ranges,
)
from threadmill.llm.lexicon import Lexicon, compile_lexicon
from threadmill.llm.shipping import ship_file, ship_library
from threadmill.llm.tables import store
from threadmill.llm.text import sha256
from threadmill.llm.vocabulary import Vocabulary, load_vocabulary
from threadmill.sources.files import read_text

_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = 1 << 20
_MAX_WORD_BYTES = 64


def default_tokenizer_file() -> str:
    """Return the URI of the word-level vocabulary in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').resolve()}"


class Codec:
    """BPE encoder and decoder that exactly matches the ``tokenizers`` library for the same file.

    Spark counts the words in ``corpus``, and up to ``lexicon_words`` of the most frequent are
    compiled with their token IDs into a ``Lexicon``. Other words go through BPE merges on demand,
    so the corpus affects only performance. Encoding and decoding are deterministic and need no
    shuffle.

    The tokenizer file may define a lossless byte-level BPE or a lowercase BPE with end-of-word
    markers.
    """

    def __init__(
        self,
        corpus: DataFrame,
        tokenizer_file: str | None = None,
        lexicon_words: int = 200_000,
    ) -> None:
        spark = corpus.sparkSession
        ship_library(spark)
        vocabulary = load_vocabulary(
            read_text(spark, tokenizer_file or default_tokenizer_file())
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        frequent_words = find_frequent_words(
            corpus, lexicon_words, vocabulary.words
        ).repartition(1)
        compiled = frequent_words.mapInArrow(
            partial(_compile_lexicon_batches, self._vocabulary), "file binary"
        ).collect()
        self._lexicon_file = ship_file(
            spark, compiled[0].file if compiled else compile_lexicon({})
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token IDs, adding no special tokens. Null gives an empty array."""
        lexicon_file = self._lexicon_file
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(SparkFiles.get(lexicon_file))
            for texts in iter_text_chunks(batches, _CHUNK_BYTES):
                yield encode_texts(texts, lexicon, vocabulary.value)

        return encode(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of the vocabulary's token IDs to text. Null gives an empty string."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in cuts(id_lists.value_lengths(), _CHUNK_IDS):
                    yield vocabulary.value.decode(id_lists[row_slice])

        return decode(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using one Python worker, not two."""
        lexicon_file = self._lexicon_file
        vocabulary = self._vocabulary

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(SparkFiles.get(lexicon_file))
            for texts in iter_text_chunks(batches, _CHUNK_BYTES):
                token_ids = encode_texts(texts, lexicon, vocabulary.value)
                decoded = vocabulary.value.decode(token_ids)
                yield pa.StructArray.from_arrays(
                    [token_ids, decoded], ["ids", "decoded"]
                )

        return round_trip(text)


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the round-tripped ``decoded_text`` to each document.

    Also adds two checksums for verification: ``ids_sha256``, over the space-separated decimal IDs,
    and ``decoded_sha256``. Null or empty text has no tokens and decodes to an empty string.
    """
    round_trip = codec.round_trip(F.col("text"))
    token_ids = F.col("token_ids")
    encoded = docs.withColumns(
        {"token_ids": round_trip["ids"], "decoded_text": round_trip["decoded"]}
    )
    return encoded.withColumns(
        {
            "n_tokens": F.size(token_ids).cast("long"),
            "ids_sha256": sha256(F.concat_ws(" ", token_ids.cast("array<string>"))),
            "decoded_sha256": sha256(F.col("decoded_text")),
        }
    )


def encode_texts(
    texts: pa.Array, lexicon: Lexicon, vocabulary: Vocabulary
) -> pa.ListArray:
    """Encode texts with one lexicon lookup per distinct word, applying BPE merges on a miss."""
    words = vocabulary.words(texts)
    in_lexicon, lexicon_ids, lexicon_counts = lexicon.look_up(words.spellings)
    missing_words = (
        words.spellings.filter(~in_lexicon).to_numpy(zero_copy_only=False).tolist()
    )
    fallback_ids, fallback_counts = vocabulary.encode_words(missing_words)

    offsets = sizes_to_offsets(np.concatenate([lexicon_counts, fallback_counts]))
    entry_indices = (
        np.where(
            in_lexicon,
            np.cumsum(in_lexicon),
            len(lexicon_counts) + np.cumsum(~in_lexicon),
        )
        - 1
    )
    starts = offsets[entry_indices][words.codes]
    token_counts = np.diff(offsets)[entry_indices][words.codes]
    token_ids = np.concatenate([lexicon_ids, fallback_ids])[
        ranges(starts, token_counts)
    ]
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(token_counts)[words.bounds], pa.int32()), token_ids
    )


def find_frequent_words(
    docs: DataFrame,
    limit: int,
    split: Callable[[pa.Array], TokenizedTexts] = TokenizedTexts.of,
) -> DataFrame:
    """Return up to ``limit`` of the most frequent words that occur at least twice.

    Uses the lowest frequency threshold that at most ``limit`` words exceed. The threshold comes
    from a histogram of word counts, so tasks do not have to send their own top-k word lists.
    """
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_words, split), "word string, uses long"
    )
    word_counts = store(
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    histogram = (
        word_counts.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return word_counts.filter(
        word_counts.uses > int(excluded_frequencies.max(initial=0))
    ).select("word")


def _count_words(
    split: Callable[[pa.Array], TokenizedTexts], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(
        (batch["text"] for batch in batches), 2 * _CHUNK_BYTES
    ):
        words = split(texts)
        word_counts = pa.record_batch(
            {"word": words.spellings, "uses": np.bincount(words.codes)}
        )
        yield word_counts.filter(
            pc.binary_length(words.spellings).to_numpy() <= _MAX_WORD_BYTES
        )


def _compile_lexicon_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = {}
    for batch in batches:
        words = batch["word"].to_pylist()
        token_ids, token_counts = vocabulary.value.encode_words(words)
        token_ids = token_ids.tolist()
        offsets = sizes_to_offsets(token_counts).tolist()
        for word, start, end in zip(words, offsets, offsets[1:]):
            entries[word.encode()] = tuple(token_ids[start:end])
    yield pa.record_batch({"file": [compile_lexicon(entries)]})
