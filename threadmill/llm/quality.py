"""Quality rules using only DataFrame functions: text statistics and cross-document line counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.frames import prepare_for_skew_join
from threadmill.llm.tables import look_up, store, unique_column_name
from threadmill.llm.text import (
    WHITE_SPACE,
    WORD,
    evaluate_once,
    text_or_empty,
    remove_characters,
    words,
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_MASK = 2**31 - 1


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document quality metrics. Null text is treated as empty and fails the check.

    ``n_words`` counts words, ``word_chars`` their code points, ``n_symbols`` markup characters,
    ``n_dup_lines`` lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` words covered by trigrams that occur more than once in the text.
    ``base_failed`` flags texts with too few words or too many repeated words.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(remove_characters(text, WHITE_SPACE)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": evaluate_once(F.col(words_col), _count_repeated_words),
    }
    with_counts = docs.withColumn(words_col, words(text)).withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * max_repeat_percent
    return with_counts.drop(words_col).withColumn(
        "base_failed", (n_words < min_words) | is_repetitive
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) for a text of n words.

    N-grams are first sorted as packed integers, with the hash in the high bits and the position in
    the low bits. Only those with a duplicate hash are materialized as strings and compared exactly.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.xxhash64(*ngram_at(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(text_words) - _WINDOW_WORDS), pack_ngram
    )
    candidates = _filter_repeated_items(
        packed_ngrams, lambda packed: packed.bitwiseAND(~_POSITION_MASK)
    )
    starts = _filter_repeated_items(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(text_words) >= _WINDOW_WORDS, count).otherwise(0)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate_key)

    return evaluate_once(F.sort_array(items), keep_duplicates)


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.0,
    min_share_left: float = 0.3,
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents with too little text remaining.

    Lines are compared ignoring case and whitespace. A line is removed if it occurs in more than
    ``max_documents`` distinct documents from a host, regardless of host size. Adds
    ``clean_text``, ``n_removed_lines``, ``share_left`` (the fraction of non-whitespace characters
    retained), and ``depleted`` (true if that fraction is below ``min_share_left``).

    A positive ``max_share`` exempts lines found in at most that fraction of a host's documents,
    so a large host may retain templates that would be removed from a small one.

    Rows with identical text count as one document regardless of id, so duplicate rows and exact
    copies never turn a text into boilerplate. Null hosts are grouped together. Blank lines are
    always retained, and null or empty texts are left unchanged and not flagged as depleted.
    """
    text = text_or_empty()
    page_col = unique_column_name(docs, "page")
    removal_col = unique_column_name(docs, "gone")
    host_key = F.struct(F.col(host).alias("host"))
    page_key = F.struct(
        "doc_id", host_key.alias("site"), F.unhex(F.md5(text)).alias("digest")
    )
    line_hashes = F.transform(
        F.split(F.lower(remove_characters(text, WHITE_SPACE.replace("\n", ""))), "\n"),
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("size")
        ),
    )
    hashed_docs = store(docs.select(page_key.alias("page"), line_hashes.alias("lines")))
    removals = _find_lines_to_remove(
        hashed_docs, store(_find_frequent_lines(hashed_docs, max_documents, max_share))
    )

    joined = docs.withColumn(page_col, page_key).join(
        removals.toDF(page_col, removal_col), page_col, "left"
    )
    positions = F.col(removal_col)["positions"]
    share_left = F.coalesce(F.col(removal_col)["share_left"], F.lit(1.0))
    clean_text = evaluate_once(
        F.split("text", "\n"), lambda lines: _join_remaining_lines(lines, positions)
    )
    output_columns = {
        "clean_text": F.when(positions.isNull(), F.col("text")).otherwise(clean_text),
        "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        "share_left": share_left,
        "depleted": share_left < min_share_left,
    }
    return joined.withColumns(output_columns).drop(page_col, removal_col)


def _find_frequent_lines(
    hashed_docs: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return the ``site`` and ``line`` hash of lines above both document frequency thresholds."""
    unique_docs = hashed_docs.select(
        "page.site", "page.digest", "lines"
    ).dropDuplicates(["site", "digest"])
    hashes = F.array_distinct(F.filter("lines", lambda line: line["size"] > 0)["line"])
    counts = (
        unique_docs.select("site", F.explode(hashes).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    frequent = counts.filter(F.col("count") > max_documents)
    if max_share > 0:
        limits = store(
            unique_docs.groupBy("site").agg((F.count("*") * max_share).alias("limit"))
        )
        frequent = look_up(frequent, limits, ["site"]).filter(
            F.col("count") > F.col("limit")
        )
    return frequent.select("site", "line")


def _find_lines_to_remove(
    hashed_docs: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Return the ``positions`` to remove and ``share_left`` per ``page`` with frequent lines."""
    with_totals = hashed_docs.select(
        "page", "page.site", "lines", _array_sum(F.col("lines.size")).alias("total")
    )
    lines = with_totals.select(
        "page", "site", "total", F.posexplode("lines").alias("position", "entry")
    )
    matches = look_up(
        lines.withColumn("line", F.col("entry.line")), frequent_lines, ["site", "line"]
    )
    removed = F.collect_set(F.struct("position", "entry.size"))
    share_left = 1 - _array_sum(removed["size"]) / F.col("total")
    removal = F.struct(
        removed["position"].alias("positions"), share_left.alias("share_left")
    )
    return prepare_for_skew_join(
        matches.groupBy("page", "total").agg(removal).drop("total")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _join_remaining_lines(lines: Column, removed_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_positions
    )
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
