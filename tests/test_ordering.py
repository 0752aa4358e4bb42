"""Tests that timelines, row numbering and pair generation are correct regardless of key skew."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_dataframe
from threadmill.frames import tiled_pairs
from threadmill.operators.ranking import top, with_position
from threadmill.operators.timeline import MIN_SEQ, Timeline


@pytest.fixture(scope="module")
def events():
    """Return skewed events: half share a hot key with only nulls in several consecutive slices."""
    rng = random.Random(4)
    seqs = [MIN_SEQ, *range(600), *range(2**62, 2**62 + 50)]
    return [
        (
            rng.choice(["hot", f"key {rng.randrange(40)}"]),
            seq,
            None if 100 < seq < 400 else rng.choice([None, 0, 1, 5]),
        )
        for seq in seqs
    ]


def test_timeline_slices_only_hot_keys(spark, events):
    df = create_dataframe(spark, "key string, seq long, value long", events)
    assert len(Timeline.of(df, "key").hot_key_hashes) == 1
    assert not Timeline.of(df.filter("key != 'hot'"), "key").hot_key_hashes
    assert not Timeline.of(df.limit(0), "key").hot_key_hashes


@pytest.mark.parametrize("sliced", [True, False], ids=["sliced", "plain"])
def test_timeline_window_functions_match_reference(spark, events, sliced):
    df = create_dataframe(spark, "key string, seq long, value long", events)
    timeline = Timeline.of(df, "key") if sliced else Timeline(("key",))
    df = timeline.previous(df, {"previous": F.col("value")})
    df = timeline.following(df, {"following": F.col("value")})
    df = timeline.sum_before(df, {"total": F.col("value")})

    def build_expected_row(key, seq, value):
        non_null_events = [
            event[1:] for event in events if event[0] == key and event[2] is not None
        ]
        preceding = [
            event_value for event_seq, event_value in non_null_events if event_seq < seq
        ]
        following = next(
            (
                event_value
                for event_seq, event_value in non_null_events
                if event_seq > seq
            ),
            None,
        )
        previous, total = (preceding[-1], sum(preceding)) if preceding else (None, None)
        return key, seq, value, previous, following, total

    assert row_multiset(df) == row_multiset(
        build_expected_row(*event) for event in events
    )


def test_positions_are_consecutive_across_partitions(spark, like_a_cluster):
    numbered_df = with_position(spark.range(0, 5000, 5, 3), [F.desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert row_multiset(numbered_df) == row_multiset(
        zip(range(4995, -1, -5), range(1, 1001))
    )


def test_tiled_pairs_emits_each_pair_once_per_group(spark):
    group_sizes = {"large": 40, "single": 1}
    members = [
        (name, item, size) for name, size in group_sizes.items() for item in range(size)
    ]
    df = create_dataframe(spark, "name string, item int, group_size int", members)
    pairs_df = tiled_pairs(df, ["name"], "item", 7)
    pairs_df = pairs_df.selectExpr("name", "array_sort(array(a.item, b.item))")
    expected = [
        (name, pair)
        for name in group_sizes
        for pair in combinations(range(group_sizes[name]), 2)
    ]
    assert row_multiset(pairs_df) == row_multiset(expected)


def test_top_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="ranking"):
        top(spark.range(3), [F.asc("id")], 0)
