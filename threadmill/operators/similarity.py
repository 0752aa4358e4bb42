"""Exact top-k similar posts by the Jaccard similarity of their fans (upvoters).

Two posts are compared only if they share a fan. A user who upvotes a large part of the site would
alone generate a quadratic number of pairs, so all such *high-degree* users are excluded from pair
generation. Each post instead stores its high-degree fans in ``circle``, and the overlap of those
sets is added to the count of any pair generated by low-degree fans. Pairs that share only
high-degree fans are found using a per-post lower bound on similarity, with the prefix and size
filters derived from it (Xiao et al., "Top-k Set Similarity Joins", 2009).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.frames import prepare_for_skew_join, tiled_pairs
from threadmill.operators.ranking import top_per_group, with_position
from threadmill.sources.scratch import materialize

_BLOCK_SIZE = 1000
_PARTNERS_PER_BLOCK = 64

_CIRCLE_INTERSECTION_SQL = "array_intersect(a.circle, b.circle)"
_CIRCLE_SIMILARITY_SQL = f"size({_CIRCLE_INTERSECTION_SQL}) / (a.fans + b.fans - size({_CIRCLE_INTERSECTION_SQL}))"
_POST_STRUCT_SQL = "struct(post_id, fans, circle)"


def find_similar_posts(upvotes: DataFrame, size: int, min_shared: int) -> DataFrame:
    """Return each post's ``size`` most similar posts that share at least ``min_shared`` fans.

    ``upvotes`` must be unique on ``user_id`` and ``post_id``.
    """
    if min_shared < 1:
        raise ValueError("related posts must share at least one fan")
    upvotes = materialize(upvotes.select("user_id", "post_id"))
    degrees = materialize(
        upvotes.groupBy("user_id").agg(F.count("*").alias("group_size"))
    )
    # With N upvotes, fewer than sqrt(N) users can exceed sqrt(N), which bounds the circle size.
    is_high_degree = F.col("group_size") > math.sqrt(upvotes.count())
    upvotes_with_degree = upvotes.join(degrees, "user_id")
    high_degree_fans = F.collect_list(
        F.when(is_high_degree, F.struct("group_size", "user_id"))
    )
    fans_by_degree = F.sort_array(high_degree_fans)["user_id"].alias("circle")
    posts = upvotes_with_degree.groupBy("post_id").agg(
        F.count("*").alias("fans"), fans_by_degree
    )
    posts = materialize(posts.filter(F.col("fans") >= min_shared))
    low_degree_upvotes = upvotes_with_degree.filter(
        ~is_high_degree & (F.col("group_size") > 1)
    )
    user_posts = materialize(low_degree_upvotes.join(posts, "post_id"))

    candidate_pairs = tiled_pairs(
        user_posts, ["user_id"], "post_id", _BLOCK_SIZE
    ).selectExpr("a", "b", "1 AS met")
    posts_with_circle = posts.filter(F.size("circle") >= min_shared)
    if not posts_with_circle.isEmpty():
        candidate_pairs = candidate_pairs.unionByName(
            _find_candidate_pairs(posts_with_circle, size, min_shared)
        )
    return _rank_pairs(candidate_pairs, size, min_shared)


def _find_candidate_pairs(posts: DataFrame, size: int, min_shared: int) -> DataFrame:
    """Return pairs covering each post's top matches when only high-degree fans count as shared.

    Low-degree fans can only increase these similarities, so no other post can rank unless a
    low-degree fan generates its pair. Posts with the same ``circle`` and fan count share a
    *signature*, which is searched once. For each ``circle``, only the posts with the fewest fans
    can be a top match. ``size + 1`` rows are kept throughout because a post may match itself.
    """
    fan_count_order = [F.asc("fans"), F.desc("post_id")]
    representatives = materialize(
        top_per_group(posts, ["circle"], fan_count_order, size + 1).drop("rank")
    )
    candidates = _candidates(
        _compute_similarity_lower_bounds(posts, size, min_shared),
        representatives,
        min_shared,
    )
    meets_thresholds_sql = f"size({_CIRCLE_INTERSECTION_SQL}) >= {min_shared} AND {_CIRCLE_SIMILARITY_SQL} >= floor"
    candidates = candidates.filter(
        f"get({_CIRCLE_INTERSECTION_SQL}, 0) = user_id AND {meets_thresholds_sql}"
    ).select("a", "b")
    order = [F.expr(_CIRCLE_SIMILARITY_SQL).desc(), F.desc("b.post_id")]
    top_matches = top_per_group(candidates, ["a"], order, size + 1).select(
        "a.circle", "a.fans", "b"
    )
    pairs = posts.join(prepare_for_skew_join(top_matches), ["circle", "fans"]).filter(
        "post_id != b.post_id"
    )
    return pairs.selectExpr(f"{_POST_STRUCT_SQL} AS a", "b", "0 AS met")


def _compute_similarity_lower_bounds(
    posts: DataFrame, size: int, min_shared: int
) -> DataFrame:
    """Return each signature ``a`` with ``floor``, a lower bound on its top ``size`` similarities.

    Sorting makes similar ``circle`` arrays adjacent, so the bound comes from a post's neighbours.
    """
    sorted_posts = with_position(
        posts, [F.asc("circle"), F.asc("fans"), F.desc("post_id")], "place"
    )
    signatures = sorted_posts.groupBy(F.struct("fans", "circle").alias("a")).agg(
        F.min("place").alias("own")
    )
    neighbour_positions = F.expr(
        f"explode(sequence(own - {2 * size}, own + {2 * size}))"
    )
    neighbours = signatures.withColumn("place", neighbour_positions).join(
        sorted_posts.selectExpr("place", f"{_POST_STRUCT_SQL} AS b"), "place"
    )
    similarity_sql = f"IF(place != own AND size({_CIRCLE_INTERSECTION_SQL}) >= {min_shared}, {_CIRCLE_SIMILARITY_SQL}, NULL)"
    lower_bound_sql = f"coalesce(get(sort_array(collect_list({similarity_sql}), false), {size - 1}), 0) AS floor"
    return neighbours.groupBy("a").agg(F.expr(lower_bound_sql))


def _candidates(
    signatures: DataFrame, representatives: DataFrame, min_shared: int
) -> DataFrame:
    """Join signatures ``a`` on a shared fan to representatives ``b`` that could reach ``floor``.

    Prefix filter: a match needs enough shared fans that it must include one of the signature's
    lowest-degree fans. Size filter: each fan's representatives are grouped into blocks by fan
    count, and only blocks with a feasible range of counts are probed.
    """
    inverted_index = representatives.selectExpr(
        "explode(circle) AS user_id", f"{_POST_STRUCT_SQL} AS b"
    )
    inverted_index = with_position(
        inverted_index, [F.asc("user_id"), F.asc("b.fans"), F.asc("b.post_id")], "block"
    )
    inverted_index = inverted_index.withColumn(
        "block", F.expr(f"block DIV {_PARTNERS_PER_BLOCK}")
    )
    block_stats = inverted_index.groupBy("user_id", "block").agg(
        F.min("b.fans").alias("fewest"), F.max("b.fans").alias("most")
    )
    probes = (
        signatures.selectExpr(
            "a", "floor", "posexplode(a.circle) AS (skipped, user_id)"
        )
        .withColumn("ahead", F.expr("size(a.circle) - skipped"))
        .filter(f"ahead >= {min_shared} AND ahead / a.fans >= floor")
    )
    upper_bound_sql = "least(ahead, most) / (a.fans + greatest(fewest - ahead, 0))"
    candidate_blocks = probes.join(
        prepare_for_skew_join(block_stats), "user_id"
    ).filter(f"{upper_bound_sql} >= floor")
    return candidate_blocks.join(inverted_index, ["user_id", "block"])


def _rank_pairs(candidate_pairs: DataFrame, size: int, min_shared: int) -> DataFrame:
    post_id_columns = ("a.post_id", "b.post_id")
    pairs = (
        candidate_pairs.groupBy(
            F.least(*post_id_columns).alias("low"),
            F.greatest(*post_id_columns).alias("high"),
        )
        .agg(
            F.expr(f"sum(met) + max(size({_CIRCLE_INTERSECTION_SQL})) AS shared_fans"),
            F.expr("max(a.fans + b.fans) AS fan_sum"),
        )
        .filter(F.col("shared_fans") >= min_shared)
        .selectExpr(
            "stack(2, low, high, high, low) AS (post_id, related_post_id)",
            "shared_fans",
            "shared_fans / (fan_sum - shared_fans) AS similarity",
        )
    )
    order = [F.desc("similarity"), F.desc("related_post_id")]
    return top_per_group(pairs, ["post_id"], order, size).select(
        "post_id", "rank", "related_post_id", "shared_fans", "similarity"
    )
