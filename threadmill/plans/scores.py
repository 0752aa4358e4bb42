"""Current and point-in-time post scores, and the impact of deletions on them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.forum import Forum
from threadmill.frames import filter_by_foreign_key, prepare_for_skew_join
from threadmill.operators.deletes import DELETABLE_KINDS, get_requested_ids
from threadmill.operators.feeds import get_sort_order, get_visible_posts
from threadmill.operators.ranking import top_per_group
from threadmill.operators.requests import get_post_page_views
from threadmill.operators.vote_timeline import (
    compute_counts_as_of,
    rank_daily_top_posts,
)
from threadmill.operators.votes import get_tallies, tally_votes, with_counts
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

_DAYS_SHOWN = 14


def _get_visible_post_counts(forum: Forum) -> DataFrame:
    return with_counts(get_visible_posts(forum), get_tallies(forum))


def post_tallies(spark: SparkSession, source: str) -> DataFrame:
    """Return the score, upvote count and downvote count for every post."""
    forum = Dataset.open(spark, source)
    return with_counts(forum.posts.selectExpr("id AS post_id"), get_tallies(forum))


def controversial_posts(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each community's most controversial posts, ranked by ``min(upvotes, downvotes)``."""
    posts = _get_visible_post_counts(Dataset.open(spark, source)).withColumns(
        {
            "dissent": F.least("num_upvotes", "num_downvotes"),
            "voters": F.expr("num_upvotes + num_downvotes"),
        }
    )
    sort_order = [F.desc("dissent"), F.asc("voters"), F.desc("post_id")]
    return top_per_group(
        posts.filter("dissent > 0"), ["community_id"], sort_order, size
    ).selectExpr(
        "community_id",
        "rank",
        "post_id",
        "num_upvotes",
        "num_downvotes",
        "dissent",
        "num_upvotes / voters AS upvote_share",
    )


def score_at_view(spark: SparkSession, source: str) -> DataFrame:
    """Return the point-in-time vote counts for each post page view."""
    forum = Dataset.open(spark, source)
    return compute_counts_as_of(
        forum, forum.table("vote_log"), get_post_page_views(forum.table("request_log"))
    )


def daily_top_feeds(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return end-of-day snapshots of the top feed, with each post's rank on the previous day.

    The date range defaults to the two weeks ending today.
    """
    last_day = last_day or date.today()
    first_day = first_day or last_day - timedelta(days=_DAYS_SHOWN - 1)
    forum = Dataset.open(spark, source)
    return rank_daily_top_posts(
        forum, forum.table("vote_log"), first_day, last_day, size
    )


def feeds_after_deletions(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each community's top feed after deletions, with the previous scores and ranks.

    A post may previously have ranked very low in a large community. To avoid a full sort, the old
    rank is computed by comparing the community's posts with the at most ``size`` posts in its
    feed and counting those that ranked at least as high.
    """
    forum = Dataset.open(spark, source)
    deletions = forum.table("deletions")
    deleted_users = prepare_for_skew_join(
        filter_by_foreign_key(forum.users, "id", get_requested_ids(deletions, "user"))
    )
    deleted_votes = filter_by_foreign_key(forum.votes, "user_id", deleted_users)
    deleted_tallies = tally_votes(deleted_votes).selectExpr(
        "post_id", "vote_score AS lost"
    )
    scores = _get_visible_post_counts(forum).join(deleted_tallies, "post_id", "left")
    rescored_posts = materialize(
        scores.selectExpr(
            "community_id",
            "post_id",
            "user_id",
            "vote_score - coalesce(lost, 0) AS vote_score",
            "vote_score AS old_score",
        )
    )
    remaining = rescored_posts
    for kind in DELETABLE_KINDS:
        remaining = remaining.join(
            get_requested_ids(deletions, kind), F.expr(f"{kind}_id = id"), "anti"
        )
    columns = ["community_id", "rank", "post_id", "vote_score", "old_score"]
    pages = top_per_group(remaining, ["community_id"], get_sort_order("top"), size)
    page_posts = prepare_for_skew_join(pages.select(columns))
    old_sort_keys = rescored_posts.selectExpr(
        "community_id", "struct(old_score, post_id) AS rival"
    )
    ranked_at_or_above = old_sort_keys.join(page_posts, "community_id").filter(
        "rival >= struct(old_score, post_id)"
    )
    return ranked_at_or_above.groupBy(columns).agg(
        F.count("*").cast("int").alias("old_rank")
    )
