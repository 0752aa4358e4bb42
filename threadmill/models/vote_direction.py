"""Predict whether a user will upvote or downvote a post."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import prepare_for_skew_join
from threadmill.operators.votes import VOTE_KEY
from threadmill.sources.dataset import Dataset

# Pseudo-count that smooths each user's and post's upvote rate toward the site-wide rate.
_PRIOR_VOTES = 6


def with_upvote_probability(pairs: DataFrame, training_votes: DataFrame) -> DataFrame:
    """Add ``upvote_probability`` to pairs of ``user_id`` and ``post_id``.

    Adds a user bias and a post bias, estimated from ``training_votes``, to the site-wide log-odds.
    The bias shrinks toward zero for users and posts with few votes and is zero for unseen ones.
    """
    upvotes = "count_if(vote_direction = 1)"
    downvotes = "count_if(vote_direction = -1)"
    base_rate = training_votes.selectExpr(
        f"({upvotes} + 1) / ({upvotes} + {downvotes} + 2)"
    ).first()[0]
    base_log_odds = math.log(base_rate / (1 - base_rate))
    smoothed_log_odds = F.log(
        (F.expr(upvotes) + _PRIOR_VOTES * base_rate)
        / (F.expr(downvotes) + _PRIOR_VOTES * (1 - base_rate))
    )
    df, log_odds = pairs, F.lit(base_log_odds)
    for key in VOTE_KEY:
        biases = training_votes.groupBy(key).agg(
            (smoothed_log_odds - base_log_odds).alias(f"{key}_leaning")
        )
        df = df.join(prepare_for_skew_join(biases), key, "left")
        log_odds += F.coalesce(f"{key}_leaning", F.lit(0.0))
    return df.select(
        *pairs.columns, (1 / (1 + F.exp(-log_odds))).alias("upvote_probability")
    )


def predict_vote_direction(
    spark: SparkSession, source: str, hold_out_every: int = 5
) -> DataFrame:
    """Return predictions and actual directions for held-out votes, training on the rest."""
    votes = Dataset.open(spark, source).votes.filter("vote_direction IN (1, -1)")
    is_held_out = (
        sum(F.col(key) % hold_out_every for key in VOTE_KEY) % hold_out_every == 0
    )
    test_votes = votes.filter(is_held_out).selectExpr(
        *VOTE_KEY, "vote_direction AS actual_direction"
    )
    return with_upvote_probability(test_votes, votes.filter(~is_held_out))
