"""Helpers for generating small synthetic corpora and comparing query results."""

from __future__ import annotations

import random
import re

import duckdb

from tests.helpers import row_multiset, create_dataframe
from threadmill.llm.sql import load_statement

COLUMNS = "doc_id long, text string, lang string, source string"

# Syllables of synthetic languages. Some overlap so that single letters don't identify a language.
SYLLABLES = {
    "en": "th er on an re he in ed nd ing wh ly".split(),
    "de": "en er ch ein sch ung ge keit ü zu ie be".split(),
    "fr": "é eau ou ai en le ment que oi eux re è".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}

# Synthetic edge cases: null and blank texts, Unicode spaces, combining marks and wide characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "12 34 !! ??",
    "no\xa0break\u2003em\x85next\x1cfile sep\u2028line",
    "İSTANBUL ΟΔΟΣ ǅ Straße ﬁn e\u0301 \u0301lone",
    "😀 𝔘𝔫𝔦 \0 nul \ufeff 漢字かな",
    " padded\n\nlines \r\n padded\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_document_rows(seed: int = 0, count: int = 120) -> list[tuple]:
    """Generate document rows with unique IDs in random order.

    The texts include edge cases, exact duplicates, near-duplicates and repeated passages.
    """
    rng = random.Random(seed)
    footer = "Read more on our made-up site"
    texts = [(text, rng.choice([None, "en"])) for text in EDGE_CASE_TEXTS * 2]
    while len(texts) < count:
        base_text, base_lang = rng.choice(texts)
        lang = rng.choice([*SYLLABLES])
        base_words = split_words(base_text)
        new_text = generate_text(rng, rng.choice([5, 12, 13, 60, 400]), lang)
        offset = rng.randint(0, len(base_words))
        passage = " ".join(base_words[offset:][: rng.randint(11, 40)])
        variants = [
            (new_text, lang),
            (f"{new_text}\n{rng.choice([footer, footer.upper()])}\n{footer}", lang),
            (f"{new_text} <b> {new_text} #", lang),
            (f"{new_text} {passage} {generate_text(rng, 20, lang)}", lang),
            (base_text, base_lang),
            ("\t\n".join(base_words), base_lang),
            (" ".join([*base_words[:offset], "edit", *base_words[offset:]]), base_lang),
        ]
        texts.append(rng.choices(variants, [3, 5, 1, 3, 1, 1, 2])[0])
    ids = rng.sample([*range(-5, 3 * count), 2**40, 2**63 - 1, -(2**63)], count)
    sources = rng.choices(["big", "small", None], [6, 1, 1], k=count)
    return [
        (doc_id, *text, source) for doc_id, text, source in zip(ids, texts, sources)
    ]


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_dataframe(spark, COLUMNS, padded_rows).repartition(partitions)


def assert_matches_sql(query, spark, corpus_dir) -> None:
    result_df = query(spark, str(corpus_dir))
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(load_statement(query.__name__))
        assert result_df.columns == expected.columns
        assert row_multiset(result_df) == row_multiset(expected.fetchall())
