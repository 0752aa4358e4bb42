"""Published byte-level BPE vocabularies: how they split texts, number them and spell them again."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from threadmill.llm.arrays import TokenizedTexts, joined, sizes_to_offsets
from threadmill.llm.merges import MergeTable

# Printable Latin-1, which all Unicode versions normalize, lowercase and classify identically.
_PLAIN_CHARACTERS = "".join(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]))
_WORD_END = "\n"
# The split pattern used by the ``ByteLevel`` pre-tokenizer.
_PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def load_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Load a vocabulary from the contents of a ``tokenizers`` JSON file."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    for vocabulary_cls in (WordEndVocabulary, ByteLevelVocabulary):
        if _is_plain_bpe(config) and vocabulary_cls.fits(tokenizer, config):
            return vocabulary_cls(tokenizer, config)
    raise ValueError(
        "the tokenizer must be a byte-level BPE, either lossless or with word ends"
    )


class Vocabulary(ABC):
    """A vocabulary that encodes a text by concatenating the token ids of its ``words``."""

    def __init__(
        self, tokenizer: Tokenizer, model: dict, plain_characters: str
    ) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        special_regex = "|".join(
            map(regex.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({special_regex or '(?!)'})")
        self._unusual = regex.compile(
            f"[^{regex.escape(plain_characters)}]|{special_regex or '(?!)'}"
        )

        vocab = model["vocab"]
        symbols = _byte_symbols()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._last = np.array([vocab[symbol + suffix] for symbol in symbols], np.int32)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(pairs, vocab)

    @staticmethod
    @abstractmethod
    def words(texts: pa.Array) -> TokenizedTexts:
        """Split texts into words at boundaries that no token spans."""

    @abstractmethod
    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens. A null list yields an empty string."""

    @abstractmethod
    def _plain_pieces(self, words: list[str]) -> Iterator[Iterable[str]]:
        """Pre-tokenize each word. The words must contain only plain characters."""

    @abstractmethod
    def _pieces(self, text: str) -> Iterable[str]:
        """Pre-tokenize arbitrary text that contains no special tokens."""

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word."""
        pieces, word_offsets, special_indices = self._split(words)
        encoded = [*map(str.encode, pieces)]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        sizes = np.fromiter(map(len, encoded), np.int64)
        offsets = sizes_to_offsets(sizes)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        symbols[offsets[special_indices]] = [
            self._special[pieces[i]] for i in special_indices
        ]
        sizes[special_indices] = 1
        merged = self._merges.apply(symbols, offsets[:-1], sizes)
        return merged[merged >= 0], np.diff(
            sizes_to_offsets(merged >= 0)[offsets[word_offsets]]
        )

    def _split(self, words: list[str]) -> tuple[list[str], list[int], list[int]]:
        """Return the pre-tokenized pieces, per-word piece offsets and special token indices.

        Plain words take a regex fast path. Others use the tokenizer's own preprocessing, which is
        slower but has the authoritative Unicode tables.
        """
        fallback_matches = [*map(self._unusual.search, words)]
        plain_pieces = self._plain_pieces(
            [
                word
                for word, needs_fallback in zip(words, fallback_matches)
                if not needs_fallback
            ]
        )
        pieces = []
        word_offsets = [0]
        special_indices = []
        for word, needs_fallback in zip(words, fallback_matches):
            if not needs_fallback:
                pieces += next(plain_pieces)
            for part in self._special_pattern.split(word) if needs_fallback else ():
                if part in self._special:
                    special_indices.append(len(pieces))
                    pieces.append(part)
                else:
                    pieces += self._pieces(part)
            word_offsets.append(len(pieces))
        return pieces, word_offsets, special_indices


class WordEndVocabulary(Vocabulary):
    """A vocabulary that lowercases text, drops whitespace and adds an end-of-word suffix.

    Ids decode to space-separated tokens.
    """

    words = staticmethod(TokenizedTexts.of)

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        super().__init__(tokenizer, config["model"], _PLAIN_CHARACTERS)
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]
        piece_regex = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._piece_or_end = regex.compile(f"{piece_regex}|{_WORD_END}")

    @staticmethod
    def fits(tokenizer: Tokenizer, config: dict) -> bool:
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", ())
        return (
            bool(config["model"].get("end_of_word_suffix"))
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b")]
            == ["a", "b"]
            and tokenizer.normalizer is not None
            and tokenizer.normalizer.normalize_str(_PLAIN_CHARACTERS)
            == _PLAIN_CHARACTERS.lower()
            and tokenizer.decoder is None
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return _ids_to_text(ids, self._tokens, " ")

    def _plain_pieces(self, words: list[str]) -> Iterator[Iterable[str]]:
        lowercased = _WORD_END.join([*words, ""]).lower()
        next_piece = iter(self._piece_or_end.findall(lowercased)).__next__
        return (iter(next_piece, _WORD_END) for _ in words)

    def _pieces(self, text: str) -> Iterable[str]:
        splits = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))
        return (piece for piece, _ in splits)


class ByteLevelVocabulary(Vocabulary):
    """A lossless vocabulary: ids decode to the original text. Invalid UTF-8 decodes to U+FFFD."""

    words = staticmethod(TokenizedTexts.with_spaces)

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        super().__init__(tokenizer, config["model"], _PLAIN_CHARACTERS + " \t\r\n")
        self._splitter = tokenizer.pre_tokenizer
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        self._tokens = pa.array(
            (
                bytes(map(symbol_to_byte.get, token))
                if set(token) <= symbol_to_byte.keys()
                else token.encode()
            )
            for token in map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )

    @staticmethod
    def fits(tokenizer: Tokenizer, config: dict) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            not config["model"].get("end_of_word_suffix")
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and (config["decoder"] or {}).get("type") == "ByteLevel"
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        texts = _ids_to_text(ids, self._tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _plain_pieces(self, words: list[str]) -> Iterator[Iterable[str]]:
        return map(_PRETOKENIZER_PATTERN.findall, words)

    def _pieces(self, text: str) -> Iterable[str]:
        return (
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        )


def _ids_to_text(
    ids: pa.ListArray, tokens: pa.Array, separator: str | bytes
) -> pa.Array:
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    return joined(tokens.take(ids.flatten()), sizes_to_offsets(sizes), separator)


def _byte_symbols() -> list[str]:
    """Map each byte to its own character if printable, otherwise to the next one above U+00FF."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (symbol for symbol in alphabet if ord(symbol) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _is_plain_bpe(config: dict) -> bool:
    """Check that merges alone determine the ids and special tokens match verbatim within words."""
    model = config["model"]
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
