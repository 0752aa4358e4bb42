"""Select and summarize the comments shown on a post's page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.forum import Forum
from threadmill.operators.ranking import top_per_group

COMMENT_VIEW = ["id", "text", "created_at", "updated_at", "user"]


def newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("id")]


def newest_comments(
    comments: DataFrame, users: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each post's newest comments with their ``rank`` and nested ``user``.

    Comments without a known author are dropped before ranking so they do not count toward ``size``.
    """
    authors = users.selectExpr("id AS user_id", "struct(id, username) AS `user`")
    visible_comments = comments.filter("post_id IS NOT NULL").join(authors, "user_id")
    return top_per_group(visible_comments, ["post_id"], newest_first(), size)


def get_post_comments(forum: Forum, post_id: int, size: int = PAGE_SIZE) -> DataFrame:
    """Return one post's most recent comments, newest first."""
    comments = newest_comments(
        forum.comments.filter(F.col("post_id") == post_id), forum.users, size
    )
    return comments.orderBy("rank").limit(size).select(COMMENT_VIEW)


def with_comments(
    posts: DataFrame,
    ranked_comments: DataFrame,
    fields: Sequence[str] = tuple(COMMENT_VIEW),
) -> DataFrame:
    """Add each post's rows from ``newest_comments`` as a ``comments`` array ordered by rank."""
    collected_comments = F.collect_list(
        F.struct("rank", F.struct(*fields).alias("comment"))
    )
    comment_arrays = ranked_comments.groupBy("post_id").agg(
        F.sort_array(collected_comments)["comment"].alias("comments")
    )
    threads = posts.join(comment_arrays, "post_id", "left")
    return threads.withColumn("comments", F.coalesce("comments", F.array()))


def summarize_threads(
    comments: DataFrame, previous_summaries: DataFrame | None, size: int
) -> DataFrame:
    """Compute ``comment_count`` and the ``newest`` comments array for each post in ``comments``.

    ``previous_summaries`` covers the comments already processed. A comment that drops out of the
    array can never re-enter it, so no other state is needed for an incremental update.
    """
    counts = comments.selectExpr("post_id", "1L AS comment_count")
    candidates = comments.select("post_id", "created_at", "id")
    if previous_summaries is not None:
        affected_summaries = previous_summaries.join(
            comments.select("post_id").distinct(), "post_id", "left_semi"
        )
        counts = counts.unionByName(
            affected_summaries.select("post_id", "comment_count")
        )
        candidates = candidates.unionByName(
            affected_summaries.select("post_id", F.inline("newest"))
        )
    newest = F.sort_array(
        F.collect_list(F.struct("created_at", "id")), asc=False
    ).alias("newest")
    ranked_comments = top_per_group(candidates, ["post_id"], newest_first(), size)
    comment_arrays = ranked_comments.groupBy("post_id").agg(newest)
    totals = counts.groupBy("post_id").agg(
        F.sum("comment_count").alias("comment_count")
    )
    return totals.join(comment_arrays, "post_id")
