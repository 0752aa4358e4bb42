"""Tests that physical plans include the optimizations needed for large tables."""

from __future__ import annotations

import re

import pytest

from threadmill.forum import Forum
from threadmill.operators.activity import join_post_community
from threadmill.operators.feeds import feed, get_post_by_id
from threadmill.operators.ranking import top_per_group
from threadmill.plans.access import attribute_requests
from threadmill.plans.communities import approx_audience_overlap
from threadmill.plans.feeds import (
    community_feed_by_name,
    feed_new,
    feed_top,
    feeds_per_community,
)
from threadmill.plans.posts import comments_per_post, post_page_by_id
from threadmill.plans.scores import post_tallies
from threadmill.plans.text import expand_emoji, render_markup
from threadmill.plans.traffic import browsing_visits, post_view_conversion
from threadmill.session import overridden
from threadmill.sources.dataset import Dataset

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_post_tallies_use_column_pruning_and_partial_aggregation(
    spark, awkward, plan_of
):
    plan = plan_of(post_tallies(spark, awkward))
    assert "ReadSchema: struct<post_id:bigint,vote_direction:tinyint>" in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize("query", [feed_new, feed_top])
def test_feed_does_not_shuffle_text_columns(spark, awkward, plan_of, query):
    plan = plan_of(query(spark, awkward))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert "TakeOrderedAndProject" in plan
    assert shuffle_inputs and not any(
        re.search("title|url|username", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize("query", [feeds_per_community, comments_per_post])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward, plan_of, query):
    assert "row_number(), 25, Partial" in plan_of(query(spark, awkward))


def test_post_lookup_pushes_down_filter_to_both_scans(spark, awkward, plan_of):
    plan = plan_of(get_post_by_id(Dataset.open(spark, awkward), 42))
    assert "EqualTo(id,42)" in plan and "EqualTo(post_id,42)" in plan


def test_page_lookup_pushes_down_filter_to_posts_votes_and_comments(
    spark, awkward, plan_of
):
    plan = plan_of(post_page_by_id(spark, awkward, 42))
    scans = re.findall(
        r"/(posts|votes|post_comments)\.parquet\]\nPushedFilters: (.*)", plan
    )
    assert len({table for table, _ in scans}) == 3
    assert all("id,42)" in filters for _, filters in scans)


def detect_semi_joins_before_shuffle(df) -> dict[str, bool]:
    """Map each shuffled scan's schema to whether a broadcast semi-join filters it first."""

    def iter_shuffled_scans(node, is_shuffled=False, has_semi_join=False):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan") and is_shuffled:
            yield node.schema().simpleString(), has_semi_join
        if name.endswith("Exchange"):
            is_shuffled = name == "Exchange"
            has_semi_join = False
        has_semi_join = (
            has_semi_join
            or name == "BroadcastHashJoin"
            and "LeftSemi" in node.simpleString(9)
        )
        for index in range(children.size()):
            yield from iter_shuffled_scans(
                children.apply(index), is_shuffled, has_semi_join
            )

    return dict(
        iter_shuffled_scans(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def test_community_feed_filters_text_and_votes_before_shuffle(spark, awkward):
    scans = detect_semi_joins_before_shuffle(community_feed_by_name(spark, awkward))
    semi_join_flags = [
        has_semi_join
        for schema, has_semi_join in scans.items()
        if re.search("title|username|vote_", schema)
    ]
    assert semi_join_flags == [True] * 3


@pytest.mark.parametrize(
    ("order", "community"), [("top", 1), ("hot", 1), ("hot_literal", None)]
)
def test_feed_aggregates_votes_only_for_candidate_posts(
    spark, awkward, order, community
):
    scans = detect_semi_joins_before_shuffle(
        feed(Dataset.open(spark, awkward), order, community)
    )
    assert [
        has_semi_join
        for schema, has_semi_join in scans.items()
        if "vote_direction" in schema
    ] == [True]


def test_large_window_group_limit_is_applied_before_shuffle(spark, plan_of):
    df = spark.range(20_000).selectExpr("id % 2 AS half", "id")
    assert "row_number(), 5000, Partial" in plan_of(
        top_per_group(df, ["half"], [df.id], 5000)
    )


def test_hot_post_triggers_adaptive_skew_join(spark, plan_of):
    posts_df = spark.range(100).selectExpr(
        "id", "0L AS community_id", "id AS created_at"
    )
    forum = Forum({"posts": posts_df, "communities": spark.range(1)})
    ids_df = spark.range(0, 60_000, 1, 8)
    votes_df = ids_df.selectExpr(
        "xxhash64(id) AS user_id", "IF(id % 3 = 0, 7, id % 100) AS post_id"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with overridden(spark, small_partition_conf):
        joined_df = join_post_community(votes_df, forum)
        assert len(joined_df.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize("query", [render_markup, expand_emoji])
def test_text_rendering_avoids_exchanges_and_python_udfs(
    spark, awkward, plan_of, query
):
    assert not re.search("Exchange|Python", plan_of(query(spark, awkward)))


@pytest.mark.parametrize(
    "query",
    [
        attribute_requests,
        browsing_visits,
        post_view_conversion,
        approx_audience_overlap,
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(
    spark, awkward, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(query(spark, awkward))
    )
