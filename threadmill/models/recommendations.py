"""Personalized feeds of popular posts from the communities that a user upvotes in.

The model keeps a list of posts ranked by upvotes for each community, plus a site-wide list. The
``shelf`` column identifies the list and is null for the site-wide one. Each list is weighted by
the user's upvotes in it, and each post by its share of the list's upvotes. Only the top of each
user's lists is scanned, so the cost scales with the number of votes rather than users times posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.frames import filter_by_foreign_key, prepare_for_skew_join
from threadmill.operators.activity import visible_upvotes
from threadmill.operators.feeds import get_visible_posts
from threadmill.operators.ranking import top_per_group, with_position
from threadmill.operators.votes import VOTE_KEY, tally_votes, with_counts
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

# Weight of the site-wide list for every user, as a pseudo-count of upvotes.
_SITE_WEIGHT = 3

_RANKS_PER_ROW = 100


def recommend(
    votes: DataFrame, posts: DataFrame, users: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` posts not yet voted on for each ``id`` in ``users`` with a vote.

    ``posts`` holds the ``post_id`` and ``community_id`` of every eligible post.
    """
    list_key = F.expr("explode(array(community_id, NULL)) AS shelf")
    votes = materialize(
        votes.select(*VOTE_KEY, "vote_direction").join(posts, "post_id")
    )
    ranked_posts = with_position(
        with_counts(posts, tally_votes(votes)).select(
            "post_id", "num_upvotes", list_key
        ),
        [F.asc("shelf"), F.desc("num_upvotes"), F.desc("post_id")],
        "place",
    )
    interactions = filter_by_foreign_key(votes, "user_id", users).select(
        "user_id", "vote_direction", list_key
    )
    scores = (
        _explode_rank_ranges(_candidate_rank_ranges(interactions, ranked_posts, size))
        .join(ranked_posts, "place")
        .filter("pull * num_upvotes >= floor")
        .groupBy(VOTE_KEY)
        .agg(F.expr("max(pull * num_upvotes) AS score"))
        .join(votes, VOTE_KEY, "left_anti")
    )
    top_posts = top_per_group(
        scores, ["user_id"], [F.desc("score"), F.desc("post_id")], size
    )
    return top_posts.select("user_id", "rank", "post_id", "score")


def _candidate_rank_ranges(
    interactions: DataFrame, ranked_posts: DataFrame, size: int
) -> DataFrame:
    """Return the candidate rank range, ``front`` to ``back``, for each user and list.

    A post's score is its upvotes times the list's multiplier, ``pull``. Scanning ``size`` more
    posts than the user has voted on in a list guarantees ``size`` unseen ones, so the score at
    that rank is a lower bound, ``floor``, for every post in the feed.
    """
    list_stats = ranked_posts.groupBy(F.col("shelf").alias("name")).agg(
        F.min("place").alias("front"),
        F.max("place").alias("end"),
        F.max("num_upvotes").alias("most_upvotes"),
        F.expr("greatest(sum(num_upvotes), 1) AS shelf_upvotes"),
    )
    affinities = interactions.groupBy("user_id", "shelf").agg(
        F.expr(f"count(*) + {size} AS depth"),
        F.expr(
            f"IF(shelf IS NULL, {_SITE_WEIGHT}, count_if(vote_direction = 1)) AS weight"
        ),
    )
    cutoff_upvotes = ranked_posts.selectExpr(
        "place AS back", "num_upvotes AS least_upvotes"
    )
    ranges = (
        affinities.filter("weight > 0")
        .join(prepare_for_skew_join(list_stats), F.expr("shelf <=> name"))
        .withColumn("back", F.expr("least(end, front + depth - 1)"))
        .join(cutoff_upvotes, "back")
    )
    user_window = Window.partitionBy("user_id")
    site_multiplier = F.expr(
        "max(IF(shelf IS NULL, weight / shelf_upvotes, NULL))"
    ).over(user_window)
    score_lower_bound = F.expr("IF(back = front + depth - 1, pull * least_upvotes, 0)")
    return (
        ranges.withColumn(
            "pull", F.expr("nvl2(shelf, weight / shelf_upvotes, 0)") + site_multiplier
        )
        .withColumn("floor", F.max(score_lower_bound).over(user_window))
        .filter("pull * most_upvotes >= floor")
        .select("user_id", "pull", "floor", "front", "back")
    )


def _explode_rank_ranges(ranges: DataFrame) -> DataFrame:
    """Emit a row per ``place`` from ``front`` to ``back``, spreading long ranges across tasks."""
    chunk_starts = F.expr(f"explode(sequence(front, back, {_RANKS_PER_ROW}))")
    ranks = F.expr(
        f"explode(sequence(front, least(back, front + {_RANKS_PER_ROW} - 1)))"
    )
    return (
        ranges.withColumn("front", chunk_starts)
        .hint("rebalance")
        .withColumn("place", ranks)
    )


def recommend_posts(
    spark: SparkSession,
    source: str,
    size: int = 10,
    min_upvotes: int = 5,
    hold_out: bool = True,
) -> DataFrame:
    """Build a personalized feed of unseen posts for each active voter.

    With ``hold_out``, each voter's latest upvote is excluded from training so that the feeds can
    be evaluated by hit rate.
    """
    forum = Dataset.open(spark, source)
    latest_upvote = F.expr("max(struct(seq, post_id)).post_id AS post_id")
    voters = (
        visible_upvotes(forum)
        .groupBy("user_id")
        .agg(F.count("*").alias("upvotes"), latest_upvote)
    )
    active_voters = materialize(voters.filter(F.col("upvotes") >= min_upvotes))
    training_votes = filter_by_foreign_key(forum.votes, "user_id", forum.users)
    if hold_out:
        training_votes = training_votes.join(active_voters, VOTE_KEY, "left_anti")
    posts = get_visible_posts(forum).select("post_id", "community_id")
    return recommend(
        training_votes, posts, active_voters.selectExpr("user_id AS id"), size
    )
