"""Tests for the lexicon, BPE merges and codec, using the tokenizers library as the reference."""

import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import row_multiset, create_dataframe
from tests.llm.corpus import documents
from threadmill.llm.bpe import Codec, encode_texts, find_frequent_words
from threadmill.llm.lexicon import Lexicon, compile_lexicon
from threadmill.llm.queries import read_documents, token_digests, token_length_histogram
from threadmill.llm.vocabulary import load_vocabulary

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "aa",
    "!!",
    "'S",
    "'ll",
    " ",
    "\n",
    "\xa0",
    "Σ",
    "İ",
    "\u0301",
    "42",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
TEXT_FRAGMENTS += ["  ", "\r\n", "\t", "\x1c", "\x85", "\u2003", "\u3000", "à", "é"]

WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"


def tokenizer_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[WORD_ENDS, LOSSLESS])
def tokenizer_file(request):
    return str(tokenizer_path(request.param))


@pytest.fixture(scope="module")
def definition(tokenizer_file):
    return Path(tokenizer_file).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition):
    return load_vocabulary(definition)


@pytest.fixture(scope="module")
def lexicon_of(tmp_path_factory):
    def build_lexicon(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(
            compile_lexicon({word.encode(): (*ids,) for word, ids in entries.items()})
        )
        return Lexicon(str(path))

    return build_lexicon


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_digests_match_reference(spark, corpus, texts, library, tokenizer_file):
    expected = []
    for doc_id, text in texts.items():
        ids = encode(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert row_multiset(
        token_digests(spark, str(corpus), tokenizer_file)
    ) == row_multiset(expected)


def test_token_length_histogram_matches_reference(
    spark, corpus, texts, library, tokenizer_file
):
    expected_counts = row_multiset(
        (len(encode(library, text)),) for text in texts.values()
    )
    histogram = token_length_histogram(spark, str(corpus), tokenizer_file).collect()
    assert {(row.n_tokens,): row.documents for row in histogram} == expected_counts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
    )
)
@example(
    ["a" * 47, "a" * 48, "a" * 49, "thing" * 20_000, "!?" * 999 + " é" * 9, "😀" * 500]
)
def test_encoding_and_decoding_match_reference(library, vocabulary, lexicon_of, texts):
    frequent_words = ("the", " the", "theing", "aa", "Σ")
    lexicon = lexicon_of({word: encode(library, word) for word in frequent_words})
    ids = encode_texts(pa.array(texts, pa.string()), lexicon, vocabulary)
    assert ids.to_pylist() == [encode(library, text) for text in texts]
    decoded = library.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == decoded


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abé", max_size=6)),
)
def test_lexicon_lookup_matches_source_mapping(lexicon_of, entries, extra_words):
    words = [*extra_words, *entries]
    is_known, ids, counts = lexicon_of(entries).look_up(pa.array(words, pa.string()))
    expected = [entries[word] for word in words if word in entries]
    assert is_known.tolist() == [word in entries for word in words]
    assert (ids.tolist(), counts.tolist()) == (sum(expected, []), [*map(len, expected)])


def test_lexicon_shares_states_for_common_suffixes(lexicon_of):
    stems = {"a": 1, "b": 2, "c": 3}
    suffixes = {"ing": 7, "ed": 8}
    words = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # The initial and final states, plus one each after any stem, "i", "in" and "e".
    assert lexicon_of(words).state_count == 6


def test_find_frequent_words_respects_limit(spark):
    docs = documents(
        spark, [(1, "a a b c d"), (2, "a b\nc"), (3, None), (4, "x" * 99 + " ")] * 2
    )
    for limit, words in ((0, ""), (2, "a"), (3, "abc")):
        assert row_multiset(find_frequent_words(docs, limit)) == row_multiset(
            zip(words)
        )


def test_null_ids_decode_to_empty_string(spark):
    codec = Codec(documents(spark, []))
    ids_df = create_dataframe(spark, "ids array<int>", [(None,), ([0, 1],)])
    assert row_multiset(ids_df.select(codec.decode(F.col("ids")))) == row_multiset(
        [("",), ('! "',)]
    )


def test_lossless_vocabulary_round_trips_text(spark, corpus, texts):
    docs = read_documents(spark, str(corpus))
    codec = Codec(docs, str(tokenizer_path(LOSSLESS)))
    decoded_df = docs.select("doc_id", codec.decode(codec.encode(F.col("text"))))
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), max_size=8)))
def test_decoding_invalid_utf8_matches_reference(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "name, section, change",
    [
        (WORD_ENDS, "model", {"dropout": 0.1}),
        (LOSSLESS, "model", {"ignore_merges": True}),
        (LOSSLESS, "pre_tokenizer", {"add_prefix_space": True}),
        (LOSSLESS, "pre_tokenizer", {"use_regex": False}),
    ],
)
def test_rejects_unsupported_tokenizer_config(name, section, change):
    config = json.loads(tokenizer_path(name).read_text("utf-8"))
    config[section].update(change)
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(json.dumps(config))
