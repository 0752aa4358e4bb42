"""Batch queries for post details and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.frames import prepare_for_skew_join
from threadmill.functions.display import (
    community_link,
    post_link,
    score_line,
    user_link,
)
from threadmill.operators.feeds import build_post_views, get_posts_by_id
from threadmill.operators.pages import get_pages_by_id
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.requests import get_post_page_views
from threadmill.operators.threads import COMMENT_VIEW, newest_comments, with_comments
from threadmill.operators.votes import COUNTS, get_tallies
from threadmill.sources.dataset import Dataset


def post_detail(spark: SparkSession, source: str) -> DataFrame:
    """Return each post in the request log, with its author and community as nested structs."""
    forum = Dataset.open(spark, source)
    return get_posts_by_id(forum, get_post_page_views(forum.table("request_log")))


def post_page_by_id(
    spark: SparkSession,
    source: str,
    post_ids: Sequence[int] | int | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the rendered pages for ``post_ids``, defaulting to the posts in the request log.

    Unknown and hidden posts are omitted, and only the requested posts are rendered.
    """
    forum = Dataset.open(spark, source)
    requested = (
        get_post_page_views(forum.table("request_log"))
        if post_ids is None
        else post_ids
    )
    return get_pages_by_id(
        forum, requested, EmojiDictionary(forum.table("emoji_codes")), size
    ).selectExpr(
        "id AS post_id",
        "title_html",
        "url",
        "user.username",
        "community.name AS community_name",
        *COUNTS,
        "transform(comments, c -> struct(c.id AS id, c.html AS html, c.byline AS byline)) comments",
    )


def post_threads(spark: SparkSession, source: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return one record per visible post, with its vote counts and newest comments."""
    forum = Dataset.open(spark, source)
    latest_comments = newest_comments(forum.comments, forum.users, size)
    return with_comments(
        build_post_views(forum, get_tallies(forum)), latest_comments
    ).selectExpr(
        "id",
        "title",
        "url",
        "created_at",
        "user.username",
        "community.name AS community_name",
        *COUNTS,
        "comments",
    )


def comments_per_post(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each post's newest comments with their authors, one row per comment."""
    forum = Dataset.open(spark, source)
    return newest_comments(forum.comments, forum.users, size).selectExpr(
        "post_id",
        "rank",
        "id AS comment_id",
        "text",
        "created_at",
        "updated_at",
        "user_id",
        "user.username",
    )


def post_comments(spark: SparkSession, source: str, size: int = PAGE_SIZE) -> DataFrame:
    """Return the newest comments on each post in the request log as rendered, nested records."""
    forum = Dataset.open(spark, source)
    requested = (
        get_post_page_views(forum.table("request_log")).select("post_id").distinct()
    )
    comments = forum.comments.join(
        prepare_for_skew_join(requested), "post_id", "left_semi"
    )
    latest_comments = newest_comments(comments, forum.users, size).select(
        "post_id", "rank", *COMMENT_VIEW
    )
    return EmojiDictionary(forum.table("emoji_codes")).render(
        latest_comments, "text", "html", ["id"]
    )


def display_columns(spark: SparkSession, source: str) -> DataFrame:
    """Format each visible post's page links and score line for display."""
    forum = Dataset.open(spark, source)
    return build_post_views(forum, get_tallies(forum)).select(
        "post_id",
        post_link(F.col("post_id")).alias("post_link"),
        user_link(F.col("user.username")).alias("user_link"),
        community_link(F.col("community.name")).alias("community_link"),
        score_line(*map(F.col, COUNTS)).alias("score_line"),
    )
