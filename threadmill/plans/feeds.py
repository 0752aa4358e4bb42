"""Ranked post feeds and community listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.frames import filter_by_foreign_key, broadcast_if_small
from threadmill.operators.feeds import (
    SORT_METHODS,
    feed,
    restrict_to_authors,
    restrict_to_posts,
    post_views,
    rank_feeds,
    get_sort_order,
    get_visible_posts,
    with_scores,
)
from threadmill.operators.names import with_name_owner
from threadmill.operators.ranking import top_per_group, with_position
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.requests import get_community_page_views
from threadmill.operators.threads import newest_first
from threadmill.operators.votes import COUNTS, get_tallies, with_counts
from threadmill.schema import COMMUNITIES
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

_FLAT_PAGE_COLUMNS = (
    "rank",
    "id",
    "title",
    "url",
    "created_at",
    "updated_at",
    *COUNTS,
    "user.id AS user_id",
    "user.username",
    "user.created_at AS user_created_at",
    "user.updated_at AS user_updated_at",
    *(f"community.{column} AS community_{column}" for column in COMMUNITIES.columns),
)


def feed_page(
    spark: SparkSession,
    source: str,
    sort_method: str = "new",
    community_id: int | None = None,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a site-wide or single-community feed as nested records with rendered titles."""
    forum = Dataset.open(spark, source)
    page = feed(forum, sort_method, community_id, size, as_of).drop("hot_score")
    page = EmojiDictionary(forum.table("emoji_codes")).render(
        page, "title", "title_html", ["id"]
    )
    return page.orderBy("rank").limit(size)


def feed_new(spark: SparkSession, source: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return the home feed: the newest posts with their author, community and vote counts."""
    return feed(Dataset.open(spark, source), "new", size=size).selectExpr(
        *_FLAT_PAGE_COLUMNS
    )


def feed_top(spark: SparkSession, source: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return the top feed: the posts with the highest all-time score."""
    return feed(Dataset.open(spark, source), "top", size=size).selectExpr(
        *_FLAT_PAGE_COLUMNS
    )


def feed_hot(
    spark: SparkSession,
    source: str,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the hot feed: posts ranked by score divided by age in seconds at ``as_of``."""
    page = feed(Dataset.open(spark, source), "hot", size=size, as_of=as_of)
    return page.selectExpr(*_FLAT_PAGE_COLUMNS, "hot_score")


def feed_hot_literal(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return posts in ``score / now - created_at`` order: oldest first, ties broken by score."""
    return feed(Dataset.open(spark, source), "hot_literal", size=size).selectExpr(
        *_FLAT_PAGE_COLUMNS
    )


def feeds_per_community(
    spark: SparkSession,
    source: str,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the first feed page for every community and sort method."""
    forum = Dataset.open(spark, source)
    scored_posts = with_scores(get_visible_posts(forum), get_tallies(forum), as_of)
    return rank_feeds(
        scored_posts, list(SORT_METHODS), size, per=["community_id"]
    ).select(
        "community_id",
        "sort_method",
        "rank",
        "post_id",
        "created_at",
        *COUNTS,
        "hot_score",
    )


def community_feed_by_name(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Resolve each community name variant in the request log and return its newest posts.

    Posts are selected first, so votes are aggregated and text is shuffled only for those posts.
    """
    forum = Dataset.open(spark, source)
    names = (
        get_community_page_views(forum.table("request_log"))
        .select("requested_name")
        .distinct()
    )
    resolved = with_name_owner(names, "requested_name", forum.communities, "name")
    requested = materialize(
        resolved.selectExpr("requested_name", "holder.id AS community_id")
    )
    posts = get_visible_posts(forum).select(
        "post_id", "community_id", "created_at", "user_id"
    )
    candidates = filter_by_foreign_key(
        posts, "community_id", requested.selectExpr("community_id AS id")
    )
    latest_posts = top_per_group(
        candidates, ["community_id"], get_sort_order("new"), size
    )
    page_posts = broadcast_if_small(materialize(latest_posts))
    post_ids, author_ids = (
        page_posts.selectExpr(f"{column} AS id") for column in ("post_id", "user_id")
    )
    filtered_forum = restrict_to_authors(restrict_to_posts(forum, post_ids), author_ids)
    views = with_counts(
        post_views(filtered_forum, page_posts.drop("user_id")),
        get_tallies(forum, post_ids),
    )
    return requested.join(views, "community_id").selectExpr(
        "requested_name",
        "rank",
        "community_id",
        "community.name AS community_name",
        "post_id",
        "title",
        "url",
        "created_at",
        "user.username",
        *COUNTS,
    )


def list_communities(spark: SparkSession, source: str) -> DataFrame:
    """Return all communities ranked newest first, as listed in the post submission form."""
    ranked = with_position(
        Dataset.open(spark, source).communities, newest_first(), "rank"
    )
    return ranked.select(F.col("rank").cast("int"), *COMMUNITIES.columns)
