"""Validate, merge and count votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import filter_by_foreign_key, split_by_candidate_keys
from threadmill.functions.times import whole_seconds
from threadmill.functions.values import parse_direction
from threadmill.operators.constraints import (
    validate_foreign_keys_prefiltered,
    apply_rejection_rules,
)
from threadmill.schema import COMMUNITIES, POSTS, USERS, VOTES

VOTE_KEY = list(VOTES.key)
COUNTS = ["vote_score", "num_upvotes", "num_downvotes"]

# The table in which jobs persist per-post counts, and the tables it is derived from.
TALLIES = "post_tallies"
TALLY_INPUTS = (USERS.name, COMMUNITIES.name, POSTS.name, VOTES.name)


def get_vote_contribution(direction_column: str) -> dict[str, Column]:
    """Return a vote's contribution to each of a post's ``COUNTS``, given its direction column."""
    return {
        "vote_score": F.expr(f"coalesce(bigint({direction_column}), 0L)"),
        "num_upvotes": F.expr(f"IF({direction_column} = 1, 1L, 0L)"),
        "num_downvotes": F.expr(f"IF({direction_column} = -1, 1L, 0L)"),
    }


def get_count_deltas(
    old_direction_column: str, new_direction_column: str
) -> list[Column]:
    """Return the delta for each of ``COUNTS`` when a vote changes direction."""
    old = get_vote_contribution(old_direction_column)
    new = get_vote_contribution(new_direction_column)
    return [(new[name] - old[name]).alias(name) for name in COUNTS]


def tally_votes(votes: DataFrame) -> DataFrame:
    """Aggregate ``COUNTS`` for each ``post_id`` that has votes."""
    sums = (
        F.sum(value).alias(name)
        for name, value in get_vote_contribution("vote_direction").items()
    )
    return votes.groupBy("post_id").agg(*sums)


def get_tallies(forum: Forum, posts: DataFrame | None = None) -> DataFrame:
    """Return the stored tallies if they are up to date, else recompute them with ``tally_votes``.

    If ``posts`` is given, only the posts in its ``id`` column are included.
    """
    is_current = forum.is_current(TALLIES, TALLY_INPUTS)
    df = forum.table(TALLIES).select("post_id", *COUNTS) if is_current else forum.votes
    if posts is not None:
        df = filter_by_foreign_key(df, "post_id", posts)
    return df if is_current else tally_votes(df)


def with_counts(df: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` for each row's ``post_id``, defaulting to 0 for posts without a tally.

    Votes are aggregated before the join, so a popular post contributes only one row to it.
    """
    return df.join(tallies, "post_id", "left").fillna(0, COUNTS)


def with_direction(vote_log: DataFrame) -> DataFrame:
    return vote_log.withColumn("direction", parse_direction(F.col("vote_direction")))


def validate_votes(
    vote_log: DataFrame, users: DataFrame, posts: DataFrame
) -> DataFrame:
    """Deduplicate logged votes and add the parsed ``direction`` and any rejection ``reason``."""
    validated = apply_rejection_rules(
        with_direction(vote_log.distinct()),
        bad_direction=F.expr("direction IS NULL"),
        missing_value=F.expr("user_id IS NULL OR post_id IS NULL"),
    )
    return validate_foreign_keys_prefiltered(
        validated, {"post_id": posts, "user_id": users}
    )


def filter_valid_votes(
    vote_log: DataFrame, users: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return the rows that ``validate_votes`` accepts, skipping the deduplication shuffle."""
    direction = parse_direction(F.col("vote_direction")).alias("direction")
    parsed = vote_log.select("seq", "ts", *VOTE_KEY, direction).filter(
        "direction IS NOT NULL"
    )
    return filter_by_foreign_key(
        filter_by_foreign_key(parsed, "post_id", posts), "user_id", users
    )


def get_latest_votes(valid_votes: DataFrame) -> DataFrame:
    """Reduce valid votes to votes table rows, keeping the latest direction per user and post."""
    return valid_votes.groupBy(VOTE_KEY).agg(
        F.max_by("direction", "seq").alias("vote_direction"),
        F.max("seq").alias("seq"),
        whole_seconds(F.min("ts")).alias("created_at"),
        whole_seconds(F.max("ts")).alias("updated_at"),
    )


def merge_votes(stored_votes: DataFrame, valid_votes: DataFrame) -> DataFrame:
    """Return the upserted row per key in ``valid_votes``, with ``is_new`` and ``old_direction``.

    The higher seq determines the direction, the stored row wins ties, and the timestamp range
    only widens. The merge is therefore idempotent and independent of order and batching. Stored
    votes are prefiltered to approximately the affected keys to avoid shuffling the rest. False
    positives from that filter are returned unchanged, with ``is_touched`` false.
    """
    latest_votes = get_latest_votes(valid_votes).withColumn("is_touched", F.lit(True))
    candidate_votes, _ = split_by_candidate_keys(stored_votes, VOTE_KEY, valid_votes)
    old_vote = F.struct("vote_direction", "seq", "created_at", "updated_at").alias(
        "old"
    )
    joined = latest_votes.join(
        candidate_votes.select(*VOTE_KEY, old_vote), VOTE_KEY, "full"
    )
    return joined.selectExpr(
        *VOTE_KEY,
        "IF(old IS NULL OR seq > old.seq, vote_direction, old.vote_direction) AS vote_direction",
        "greatest(old.seq, seq) AS seq",
        "least(old.created_at, created_at) AS created_at",
        "greatest(old.updated_at, updated_at) AS updated_at",
        "old IS NULL AS is_new",
        "old.vote_direction AS old_direction",
        "is_touched IS NOT NULL AS is_touched",
    )


def adjust_tallies(tallies: DataFrame, merged_votes: DataFrame) -> DataFrame:
    """Return the ``tallies`` rows affected by the output of ``merge_votes``, updated incrementally.

    Each row also gets its ``old_score`` and its number of ``changed_votes``.
    """
    changed_flag = F.expr(
        "IF(is_new OR NOT vote_direction <=> old_direction, 1L, 0L) AS changed_votes"
    )
    affected_votes = merged_votes.filter("is_touched")
    deltas = affected_votes.select(
        "post_id", *get_count_deltas("old_direction", "vote_direction"), changed_flag
    )
    post_deltas = deltas.groupBy("post_id").agg(
        *(F.sum(name).alias(f"{name}_change") for name in COUNTS),
        F.sum("changed_votes").alias("changed_votes"),
    )
    updated_counts = {name: F.expr(f"{name} + {name}_change") for name in COUNTS}
    adjusted = tallies.join(post_deltas, "post_id").withColumns(
        {"old_score": F.col("vote_score"), **updated_counts}
    )
    return adjusted.select(*tallies.columns, "old_score", "changed_votes")
