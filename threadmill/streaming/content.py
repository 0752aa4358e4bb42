"""Streaming ingestion and deletion of users, posts and comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.frames import filter_by_foreign_key
from threadmill.jobs.deletions import stage_deletions
from threadmill.jobs.journal import REQUESTS, SUBMISSIONS, deduplicate_new_rows
from threadmill.jobs.requests import stage_signups
from threadmill.jobs.submissions import stage_submissions
from threadmill.operators.requests import SIGNUP, is_route
from threadmill.operators.threads import summarize_threads
from threadmill.sources.changes import append, upsert
from threadmill.sources.dataset import Dataset
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream

_COUNTED_TABLE = "threads_counted"


def stream_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Validate and append submitted posts and comments. New posts accept comments immediately."""
    kinds = ("post", "comment")
    stream = LogStream(spark, source, target, arrivals, "ingest", ["submissions"])

    def ingest_batch(forum: Dataset, submissions: DataFrame) -> Dataset:
        return stage_submissions(forum, submissions, kinds, as_of)

    outcomes = SUBMISSIONS.outcomes(stream.run(ingest_batch)).filter(
        F.col("kind").isin(*kinds)
    )
    return outcomes.select("seq", "kind", "outcome", "id", "created_at")


def stream_signups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Register users as signup requests arrive. Return all users, with ``signup_seq`` for new ones."""
    stream = LogStream(spark, source, target, arrivals, "signups", ["request_log"])
    forum = stream.run(stage_signups)
    signups = forum.table(REQUESTS.accepted_table).filter(is_route(SIGNUP))
    return forum.users.join(signups.selectExpr("id", "seq AS signup_seq"), "id", "left")


def stream_threads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Maintain each post's comment count and latest comments, handling out-of-order arrival.

    Redelivered comments are deduplicated.
    """

    def update_threads(forum: Dataset, comments: DataFrame) -> Dataset:
        valid_df = filter_by_foreign_key(
            filter_by_foreign_key(comments, "post_id", forum.posts),
            "user_id",
            forum.users,
        )
        new_df = deduplicate_new_rows(
            forum, valid_df.select("id", "post_id", "created_at"), _COUNTED_TABLE
        )
        previous_summaries = forum.table("threads") if forum.has("threads") else None
        summaries = summarize_threads(new_df, previous_summaries, size)
        counted_ids_change = append(_COUNTED_TABLE, new_df.select("id"))
        return forum.stage(
            [upsert("threads", summaries, ["post_id"]), counted_ids_change]
        )

    stream = LogStream(spark, source, target, arrivals, "threads", ["post_comments"])
    threads = stream.run(update_threads).table("threads")
    return threads.selectExpr(
        "post_id",
        "comment_count",
        "newest[0].created_at AS last_comment_at",
        "newest.id AS newest_comment_ids",
    )


def stream_deletions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Apply deletion requests as they arrive. Return vote and comment totals per remaining post."""
    stream = LogStream(spark, source, target, arrivals, "deletions", ["deletions"])
    forum = stream.run(stage_deletions)
    vote_stats = forum.votes.groupBy("post_id").agg(
        F.count("*").alias("vote_count"), F.sum("vote_direction").alias("vote_score")
    )
    comment_stats = forum.comments.groupBy("post_id").agg(
        F.count("*").alias("comment_count"),
        F.expr("count_if(user_id IS NULL) AS authorless_comments"),
    )
    posts = forum.posts.selectExpr("id AS post_id", "user_id", "community_id")
    post_stats = posts.join(vote_stats, "post_id", "left").join(
        comment_stats, "post_id", "left"
    )
    return post_stats.fillna(
        0, ["vote_count", "vote_score", "comment_count", "authorless_comments"]
    )
