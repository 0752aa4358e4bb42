"""Reports on posted links and their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.functions.links import canonical_link, is_web_link, link_host
from threadmill.operators.feeds import get_visible_posts
from threadmill.operators.ranking import top_per_group
from threadmill.operators.votes import get_tallies, with_counts
from threadmill.sources.dataset import Dataset


def repeated_links(spark: SparkSession, source: str) -> DataFrame:
    """Find links posted more than once, with the earliest and highest-scoring post for each."""
    forum = Dataset.open(spark, source)
    posts = forum.posts.filter(is_web_link(F.col("url"))).select(
        F.col("id").alias("post_id"),
        "community_id",
        "created_at",
        canonical_link(F.col("url")).alias("link"),
    )
    posts_by_link = with_counts(posts, get_tallies(forum)).groupBy("link")
    return posts_by_link.agg(
        F.count("*").alias("post_count"),
        F.count_distinct("community_id").alias("community_count"),
        F.expr("min(struct(created_at, post_id)).post_id AS first_post_id"),
        F.expr("max(struct(vote_score, post_id)).post_id AS best_post_id"),
        F.sum("vote_score").alias("total_score"),
    ).filter("post_count > 1")


def link_host_ranking(
    spark: SparkSession, source: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top link hosts in each community by total post score."""
    forum = Dataset.open(spark, source)
    posts = get_visible_posts(forum).select(
        "post_id", "community_id", "user_id", link_host(F.col("url")).alias("host")
    )
    host_stats = (
        with_counts(posts.filter("host IS NOT NULL"), get_tallies(forum))
        .groupBy("community_id", "host")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("user_id").alias("author_count"),
            F.sum("vote_score").alias("total_score"),
        )
    )
    sort_order = [F.desc("total_score"), F.desc("post_count"), F.asc("host")]
    return top_per_group(host_stats, ["community_id"], sort_order, size).select(
        "community_id", "rank", "host", "post_count", "author_count", "total_score"
    )
