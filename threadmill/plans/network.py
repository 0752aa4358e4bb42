"""Graph analytics on the votes that connect users and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import filter_by_foreign_key, prepare_for_skew_join, union_all
from threadmill.operators.activity import build_endorsement_edges
from threadmill.operators.graphs import bipartite_core, connected_components, page_rank
from threadmill.operators.similarity import find_similar_posts
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize


def user_influence(
    spark: SparkSession, source: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank on the upvoter-to-author graph, so influential users' upvotes weigh more."""
    forum = Dataset.open(spark, source)
    edges = materialize(build_endorsement_edges(forum))
    in_degrees = edges.groupBy(F.col("dst").alias("id")).count()
    ranks = page_rank(forum.users.select("id"), edges, damping, tolerance)
    return ranks.join(in_degrees, "id", "left").selectExpr(
        "id AS user_id", "value AS influence", "coalesce(count, 0) AS supporters"
    )


def voting_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of the mutual upvote graph to flag possible vote manipulation."""
    undirected_edges = build_endorsement_edges(Dataset.open(spark, source)).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    mutual_edges = materialize(
        undirected_edges.groupBy("src", "dst").count().filter("count = 2")
    )
    endpoints = mutual_edges.selectExpr("explode(array(src, dst)) AS id")
    degrees = endpoints.groupBy("id").agg(F.count("*").alias("partner_count"))
    components = connected_components(mutual_edges)
    ring_sizes = components.groupBy("component").agg(F.count("*").alias("ring_size"))
    rings = components.join(degrees, "id").join(
        prepare_for_skew_join(ring_sizes), "component"
    )
    return rings.selectExpr(
        "id AS user_id", "component AS ring_id", "ring_size", "partner_count"
    )


def engaged_core(spark: SparkSession, source: str, min_votes: int = 5) -> DataFrame:
    """Return the vote graph's k-core: users and posts with at least ``min_votes`` votes in it."""
    forum = Dataset.open(spark, source)
    active_votes = forum.votes.filter("vote_direction IN (1, -1)").select(
        "user_id", "post_id"
    )
    edges = materialize(
        filter_by_foreign_key(
            filter_by_foreign_key(active_votes, "post_id", forum.posts),
            "user_id",
            forum.users,
        )
    )
    core = bipartite_core(edges, ("user_id", "post_id"), min_votes)
    return union_all(
        core[f"{kind}_id"].selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS id",
            "total AS total_votes",
            "degree AS core_votes",
        )
        for kind in ("user", "post")
    )


def related_posts(
    spark: SparkSession, source: str, size: int = 10, min_shared_fans: int = 2
) -> DataFrame:
    """Find each post's most similar posts by exact Jaccard similarity of their upvoter sets."""
    forum = Dataset.open(spark, source)
    upvotes = filter_by_foreign_key(
        forum.votes.filter("vote_direction = 1"), "post_id", forum.posts
    )
    return find_similar_posts(upvotes, size, min_shared_fans)
