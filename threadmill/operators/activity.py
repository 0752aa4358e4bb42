"""User activity as a single table of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmill.forum import Forum
from threadmill.frames import filter_by_foreign_key, union_all
from threadmill.operators.feeds import get_visible_posts

ACTION_KINDS = ("post", "comment", "vote")


def get_actions(forum: Forum) -> DataFrame:
    """Union posts, comments and votes as ``kind``, ``user_id``, ``post_id`` and ``created_at``."""
    tables = (
        forum.posts.withColumnRenamed("id", "post_id"),
        forum.comments,
        forum.votes,
    )
    return union_all(
        df.selectExpr(f"'{kind}' AS kind", "user_id", "post_id", "created_at")
        for kind, df in zip(ACTION_KINDS, tables)
    )


def join_post_community(df: DataFrame, forum: Forum) -> DataFrame:
    """Add the ``community_id`` and ``posted_at`` of each row's post.

    Rows whose post or community does not exist are dropped.
    """
    posts = filter_by_foreign_key(forum.posts, "community_id", forum.communities)
    post_lookup = posts.selectExpr(
        "id AS post_id", "community_id", "created_at AS posted_at"
    )
    return df.join(post_lookup, "post_id")


def visible_upvotes(forum: Forum) -> DataFrame:
    """Return upvotes by existing users on visible posts, with the post's ``community_id``."""
    upvotes = forum.votes.filter("vote_direction = 1").select(
        "user_id", "post_id", "seq"
    )
    posts = get_visible_posts(forum).select("post_id", "community_id")
    return filter_by_foreign_key(upvotes.join(posts, "post_id"), "user_id", forum.users)


def build_endorsement_edges(forum: Forum) -> DataFrame:
    """Build edges between existing users, where ``src`` upvoted ``weight`` posts by ``dst``."""
    post_authors = filter_by_foreign_key(
        forum.posts.selectExpr("id AS post_id", "user_id AS dst"), "dst", forum.users
    )
    upvotes = forum.votes.filter("vote_direction = 1").selectExpr(
        "user_id AS src", "post_id"
    )
    endorsements = (
        filter_by_foreign_key(upvotes, "src", forum.users)
        .join(post_authors, "post_id")
        .filter("src != dst")
    )
    return (
        endorsements.groupBy("src", "dst").count().withColumnRenamed("count", "weight")
    )
