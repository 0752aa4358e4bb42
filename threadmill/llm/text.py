"""Column expressions for text processing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def remove_characters(text: Column, characters: str) -> Column:
    """Remove ``characters`` from ``text``. Byte-level ``replace`` is faster than a regex."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
