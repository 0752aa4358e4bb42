"""Cluster voters by the distribution of their upvotes across communities."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.frames import prepare_for_skew_join
from threadmill.operators.activity import visible_upvotes
from threadmill.operators.ranking import with_position
from threadmill.schema import build_schema
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize


def cluster_profiles(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each ``user_id``'s k-means ``cluster_id`` and ``distance`` to the cluster centroid.

    ``shares`` holds the profiles in long format: one ``share`` per user and ``community_id``.
    """
    feature_index = with_position(
        shares.select("community_id").distinct(), [F.asc("community_id")], "axis"
    )
    num_features = feature_index.count()
    if not num_features:
        return shares.selectExpr("user_id", "0 AS cluster_id", "0D AS distance")
    profiles = materialize(
        _build_sparse_vectors(shares.join(feature_index, "community_id"), num_features)
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id"
    ).fit(profiles)
    return _with_centroid_distance(
        materialize(model.transform(profiles).drop("features")), shares
    )


def _build_sparse_vectors(shares: DataFrame, num_features: int) -> DataFrame:
    """Build a sparse feature vector per user.

    Spark SQL has no sparse vector constructor, so each vector is parsed from JSON in the JVM.
    """
    entries = F.expr(
        "sort_array(collect_list(struct(axis - 1 AS index, share))) AS entries"
    )
    vector_fields = f"0 AS type, {num_features} AS size, entries.index AS indices, entries.share AS values"
    vector_json = F.expr(f"to_json(struct(struct({vector_fields}) AS features))")
    features = F.from_json(vector_json, build_schema(features=VectorUDT()))["features"]
    return (
        shares.groupBy("user_id")
        .agg(entries)
        .select("user_id", features.alias("features"))
    )


def _with_centroid_distance(assignments: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their cluster centroid.

    Starts from the centroid's squared norm and corrects it for the user's nonzero features.
    Both broadcast tables have one row per cluster.
    """
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("size"))
    clustered_shares = shares.join(assignments, "user_id")
    totals = clustered_shares.groupBy("cluster_id", "community_id").agg(
        F.sum("share").alias("total")
    )
    centroids = totals.join(F.broadcast(cluster_sizes), "cluster_id").withColumn(
        "mean", F.expr("total / size")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.expr("sum(mean * mean) AS squared_length")
    )
    return (
        clustered_shares.join(
            prepare_for_skew_join(centroids), ["cluster_id", "community_id"]
        )
        .groupBy("user_id", "cluster_id")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS correction"))
        .join(F.broadcast(squared_norms), "cluster_id")
        .withColumn(
            "distance", F.expr("sqrt(greatest(squared_length + correction, 0))")
        )
        .select("user_id", "cluster_id", "distance")
    )


def cluster_users(
    spark: SparkSession,
    source: str,
    clusters: int = 12,
    min_upvotes: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster active voters into audiences by the share of their upvotes in each community."""
    forum = Dataset.open(spark, source)
    upvote_counts = visible_upvotes(forum).groupBy("user_id", "community_id").count()
    shares = materialize(
        upvote_counts.withColumn(
            "upvote_count", F.sum("count").over(Window.partitionBy("user_id"))
        )
        .filter(F.col("upvote_count") >= min_upvotes)
        .withColumn("share", F.expr("count / upvote_count"))
    )
    voters = shares.select("user_id", "upvote_count").distinct()
    return voters.join(cluster_profiles(shares, clusters, seed), "user_id")
