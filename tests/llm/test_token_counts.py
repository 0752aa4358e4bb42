"""Tests for the length histogram against aggregates computed from the raw lengths."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_dataframe
from threadmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)

INPUT_LENGTHS = [
    None,
    0,
    1,
    1,
    1,
    7,
    16_383,
    16_384,
    16_384,
    50_000,
    2**31 - 1,
    2**31 - 1,
]
LENGTHS = [length or 0 for length in INPUT_LENGTHS]


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        create_dataframe(spark, "n int", [(length,) for length in INPUT_LENGTHS]),
        F.col("n"),
    )


def expected_truncated_tokens(limit):
    return sum(min(length, limit) for length in LENGTHS)


def test_suffix_sums(histogram):
    def build_expected_row(n):
        tail_lengths = [length for length in LENGTHS if length >= n]
        quantile = sum(length <= n for length in LENGTHS) / len(LENGTHS)
        sums = len(tail_lengths), sum(tail_lengths), len(LENGTHS), sum(LENGTHS)
        return n, LENGTHS.count(n), *sums, quantile, expected_truncated_tokens(n)

    assert row_multiset(histogram) == row_multiset(
        map(build_expected_row, set(LENGTHS))
    )


def test_truncated_totals_across_context_limits(histogram):
    limits = [0, 1, 5, 16_384, 20_000, 2**40]
    expected = [
        (limit, expected_truncated_tokens(limit), sum(n > limit for n in LENGTHS))
        for limit in limits
    ]
    assert row_multiset(truncated_totals(histogram, limits)) == row_multiset(expected)


def test_quantiles(histogram):
    probabilities = [0.01, 0.25, 0.5, 0.51, 0.9, 1.0]
    expected = [(p, LENGTHS[math.ceil(p * len(LENGTHS)) - 1]) for p in probabilities]
    assert row_multiset(length_quantiles(histogram, probabilities)) == row_multiset(
        expected
    )
