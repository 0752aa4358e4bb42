"""Number parsing and name normalization for user-submitted text."""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_COMBINING_ACCENT = r"[\u0300-\u036f]"
_MAX_CASED_CODE_POINT = 0x1FFFF


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_direction(text: Column) -> Column:
    """Parse a vote direction: 1 (upvote), -1 (downvote), 0 (retracted) or null if invalid."""
    direction = text.try_cast("tinyint")
    return F.when(text.rlike(_INTEGER_PATTERN) & direction.between(-1, 1), direction)


def name_key(name: Column) -> Column:
    """Normalize a name into a join or grouping key: lowercase, no accents or trailing spaces.

    A collation could give the same comparison, but Spark cannot use hash or broadcast joins on
    collated strings, so every lookup would shuffle and sort all stored names.
    """
    return fold_case_and_accents(F.rtrim(name))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase ``text`` and strip its accents."""
    folded = F.translate(
        F.regexp_replace(text, _COMBINING_ACCENT, ""), *_build_folding_table()
    )
    return F.when(F.octet_length(text) == F.length(text), ascii_lower(text)).otherwise(
        folded
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


@cache
def _build_folding_table() -> tuple[str, str]:
    """Return the uppercase and accented Unicode letters and their unaccented lowercase forms."""
    mapping = {}
    for char in map(chr, range(_MAX_CASED_CODE_POINT + 1)):
        if char.lower() != char.upper():
            lowercase = min(char.casefold(), char.lower(), key=len)
            base = re.sub(
                _COMBINING_ACCENT, "", unicodedata.normalize("NFD", lowercase)
            )
            if len(base) == 1 and base != char:
                mapping[char] = base
    return "".join(mapping), "".join(mapping.values())
