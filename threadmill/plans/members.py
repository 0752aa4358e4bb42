"""User contribution and cohort retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.times import month_start
from threadmill.operators.activity import get_actions
from threadmill.operators.votes import get_tallies, with_counts
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

_USER_COUNTS = [
    "post_count",
    "comment_count",
    "upvotes_given",
    "downvotes_given",
    "karma",
]


def user_karma(spark: SparkSession, source: str) -> DataFrame:
    """Count each user's posts, comments and votes, and rank users by karma (total post score)."""
    forum = Dataset.open(spark, source)
    scored_posts = with_counts(
        forum.posts.selectExpr("id AS post_id", "user_id"), get_tallies(forum)
    )
    post_stats = scored_posts.groupBy("user_id").agg(
        F.count("*").alias("post_count"),
        F.sum("vote_score").alias("karma"),
        F.expr("max(struct(vote_score, post_id)).post_id AS best_post_id"),
    )
    comment_stats = forum.comments.groupBy("user_id").agg(
        F.count("*").alias("comment_count")
    )
    vote_stats = forum.votes.groupBy("user_id").agg(
        F.expr("count_if(vote_direction = 1) AS upvotes_given"),
        F.expr("count_if(vote_direction = -1) AS downvotes_given"),
    )
    users = forum.users.selectExpr("id AS user_id", "username")
    for stats in (post_stats, comment_stats, vote_stats):
        users = users.join(stats, "user_id", "left")
    users = materialize(users.fillna(0, _USER_COUNTS))

    # Sort only the distinct karma values. Producing n of them takes about n * n / 4 votes, so
    # a trillion votes yield at most two million values, which is small enough to broadcast.
    higher_karma_window = Window.orderBy(F.desc("karma")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("count").over(higher_karma_window), F.lit(0)) + 1).alias(
        "karma_rank"
    )
    ranks = users.groupBy("karma").count().select("karma", rank)
    return users.join(F.broadcast(ranks), "karma").select(
        "user_id", "username", *_USER_COUNTS, "best_post_id", "karma_rank"
    )


def signup_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention per signup cohort: the share of users who post, comment or vote."""
    forum = Dataset.open(spark, source)
    month = month_start(F.col("created_at"))
    cohorts = forum.users.select(
        F.col("id").alias("user_id"), month.alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        get_actions(forum).select("user_id", month.alias("month")).distinct()
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_activity = (
        active_months.join(cohorts, "user_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_users"))
    )
    retention = F.expr("active_users / cohort_size AS retention")
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", month_offset, "cohort_size", "active_users", retention
    )
