"""Exact token counts from a histogram of encoded lengths.

A corpus of T tokens has at most about sqrt(2 T) distinct lengths, so the histogram is small, and
all further statistics are derived from its suffix sums without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.tables import look_up, store

# Lengths are summed in bands of 2^14, so no window has more than 2^17 rows for any 32-bit length.
_BAND_BITS = 14


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its count of ``documents``.

    ``documents_at_least`` and ``tokens_at_least`` are the suffix sums over this and all greater
    lengths. The derived columns are ``total_documents``, ``total_tokens``, ``quantile`` (the
    fraction of documents of at most this length) and ``truncated_tokens`` (the corpus size if every
    document is truncated to this length). Duplicate rows are counted, and null lengths count as 0.
    """
    length = F.coalesce(n_tokens.cast("long"), F.lit(0)).alias("n_tokens")
    counts = (
        docs.select(length).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    counts = store(counts).withColumns(
        {
            "tokens": F.expr("n_tokens * documents"),
            "band": F.shiftright("n_tokens", _BAND_BITS),
        }
    )
    bands = (
        counts.groupBy("band")
        .sum("documents", "tokens")
        .toDF("band", "documents", "tokens")
    )
    suffix_window = Window.orderBy(F.desc("band"))
    total_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    for measure in ("documents", "tokens"):
        band_sums = {
            f"{measure}_above": F.sum(measure).over(suffix_window) - F.col(measure),
            f"total_{measure}": F.sum(measure).over(total_window),
        }
        bands = bands.withColumns(band_sums).drop(measure)
        counts = counts.withColumn(
            f"{measure}_in_band", F.sum(measure).over(band_window)
        )
    return look_up(counts, store(bands), ["band"]).selectExpr(
        "n_tokens",
        "documents",
        "documents_above + documents_in_band AS documents_at_least",
        "tokens_above + tokens_in_band AS tokens_at_least",
        "total_documents",
        "total_tokens",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the retained tokens and the truncated documents for each ``context_limit``.

    Both ``truncated_tokens`` (the tokens retained) and ``documents_cut`` are derived from the
    suffix sums at the first length above the limit.
    """
    exploded_df = histogram.withColumn(
        "context_limit", _explode_literals(limits, "long")
    )
    length_over_limit = F.expr("IF(n_tokens > context_limit, n_tokens, NULL)")
    documents, tokens = (
        F.coalesce(F.min_by(f"{measure}_at_least", length_over_limit), F.lit(0))
        for measure in ("documents", "tokens")
    )
    retained_tokens = (
        F.max("total_tokens") - tokens + documents * F.col("context_limit")
    )
    return exploded_df.groupBy("context_limit").agg(
        retained_tokens.alias("truncated_tokens"), documents.alias("documents_cut")
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative fraction reaches each ``share``."""
    candidates = histogram.withColumn(
        "share", _explode_literals(shares, "double")
    ).filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def _explode_literals(values: Sequence[float], element_type: str) -> Column:
    return F.explode(F.lit(list(values)).cast(f"array<{element_type}>"))
