"""Reconstruct vote and score history from the stored votes and the vote log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import union_all
from threadmill.operators.feeds import get_sort_order, get_visible_posts
from threadmill.operators.ranking import top, top_per_group
from threadmill.operators.timeline import MIN_SEQ, Timeline
from threadmill.operators.votes import (
    COUNTS,
    VOTE_KEY,
    get_count_deltas,
    get_tallies,
    filter_valid_votes,
    with_counts,
)
from threadmill.sources.scratch import materialize


def _get_newer_votes(forum: Forum, vote_log: DataFrame) -> DataFrame:
    """Return valid logged votes newer than any stored vote for their key, added as ``stored``."""
    stored_votes = forum.votes.selectExpr(
        *VOTE_KEY, "struct(vote_direction, seq) AS stored"
    )
    valid_votes = filter_valid_votes(vote_log, forum.users, forum.posts)
    return valid_votes.join(stored_votes, VOTE_KEY, "left").filter(
        "stored IS NULL OR seq > stored.seq"
    )


def _get_direction_changes(
    forum: Forum, vote_log: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return logged votes whose ``direction`` differs from the ``old_direction`` they replace."""
    votes = _get_newer_votes(forum, vote_log.distinct())
    votes_with_previous = timeline.previous(
        timeline.staged(votes), {"old_direction": F.col("direction")}
    )
    old_direction = F.coalesce("old_direction", "stored.vote_direction")
    return votes_with_previous.withColumn("old_direction", old_direction).filter(
        "NOT direction <=> old_direction"
    )


def build_vote_versions(forum: Forum, vote_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per user, post and seq range with the same direction.

    Only logged changes are sorted. Stored votes, most of which never change, are joined
    to the first change that supersedes them.
    """
    timeline = Timeline.of(vote_log, *VOTE_KEY)
    changes = timeline.staged(_get_direction_changes(forum, vote_log, timeline))
    numbered_changes = timeline.staged(
        timeline.sum_before(changes, {"earlier": F.lit(1).cast("long")})
    )
    change_intervals = materialize(
        timeline.following(numbered_changes, {"to_seq": F.col("seq")})
    )
    first_changes = change_intervals.filter("earlier IS NULL").selectExpr(
        *VOTE_KEY, "seq AS to_seq"
    )
    stored_versions = forum.votes.join(first_changes, VOTE_KEY, "left").selectExpr(
        *VOTE_KEY,
        "1 AS version",
        "vote_direction",
        "seq AS from_seq",
        "to_seq",
        "updated_at AS changed_at",
    )
    logged_versions = change_intervals.selectExpr(
        *VOTE_KEY,
        "int(coalesce(earlier, 0)) + IF(stored IS NULL, 1, 2) AS version",
        "direction AS vote_direction",
        "seq AS from_seq",
        "to_seq",
        "ts AS changed_at",
    )
    return stored_versions.unionByName(logged_versions)


def compute_counts_as_of(
    forum: Forum, vote_log: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the ``COUNTS`` just before each ``seq`` for each visible ``post_id`` in ``lookups``.

    Stored tallies, vote deltas and lookups are unioned into one timeline per post, where a
    running sum gives the counts. The stored tally also carries the post's visibility flag.
    """
    changes = _get_direction_changes(forum, vote_log, Timeline.of(vote_log, *VOTE_KEY))
    deltas = changes.select(
        "post_id", "seq", *get_count_deltas("old_direction", "direction")
    )
    initial_counts = with_counts(
        get_visible_posts(forum).select("post_id"), get_tallies(forum)
    )
    initial_counts = initial_counts.withColumns(
        {"seq": F.lit(MIN_SEQ), "visible": F.lit(1).cast("long")}
    )

    lookup_keys = lookups.select("seq", "post_id")
    timeline = Timeline.of(union_all([lookup_keys, vote_log]), "post_id")
    increments = timeline.staged(union_all([initial_counts, deltas])).withColumn(
        "is_amount", F.lit(True)
    )
    events = union_all(
        [lookup_keys.distinct().withColumn("is_amount", F.lit(False)), increments]
    )
    sum_columns = {name: F.col(name) for name in [*COUNTS, "visible"]}
    running_totals = timeline.sum_before(events, sum_columns, tie="is_amount")
    return running_totals.filter("NOT is_amount AND visible = 1").select(
        "seq", "post_id", *COUNTS
    )


def _compute_daily_score_changes(
    forum: Forum, vote_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each post's daily score deltas as the array ``moves``.

    Votes are first reduced to one per user, post and day, which bounds the window size.
    """
    day = F.greatest(F.col("ts").cast("date"), F.lit(start_date)).alias("day")
    daily_votes = (
        _get_newer_votes(forum, vote_log)
        .groupBy(
            *VOTE_KEY, F.col("stored.vote_direction").alias("stored_direction"), day
        )
        .agg(F.max("seq").alias("seq"), F.max_by("direction", "seq").alias("direction"))
        .filter(F.col("day") <= end_date)
    )
    day_window = Window.partitionBy(VOTE_KEY).orderBy("day")
    effective_votes = daily_votes.withColumn(
        "direction", F.max_by("direction", "seq").over(day_window).cast("long")
    )
    previous_direction = F.coalesce(
        F.lag("direction").over(day_window), "stored_direction", F.lit(0)
    )
    return (
        effective_votes.withColumn("change", F.col("direction") - previous_direction)
        .groupBy("post_id", "day")
        .agg(F.sum("change").alias("change"))
        .groupBy("post_id")
        .agg(F.collect_list(F.struct("day", "change")).alias("moves"))
    )


def rank_daily_top_posts(
    forum: Forum, vote_log: DataFrame, start_date: date, end_date: date, size: int
) -> DataFrame:
    """Return the top ``size`` posts at the end of each ``day``, with their ``previous_rank``.

    A vote takes effect on the day of its ``ts``. Among posts with no votes in the period, only
    the top ``size`` can ever rank, so the rest are pruned before exploding by day.
    """
    if start_date > end_date:
        raise ValueError(f"the period from {start_date} to {end_date} is empty")
    order = get_sort_order("top")
    initial_counts = with_counts(
        get_visible_posts(forum).select("post_id"), get_tallies(forum)
    )
    counts_with_deltas = initial_counts.join(
        _compute_daily_score_changes(forum, vote_log, start_date, end_date),
        "post_id",
        "left",
    )
    posts = materialize(counts_with_deltas.select("post_id", "vote_score", "moves"))
    top_unchanged_posts = top(posts.filter("moves IS NULL"), order, size).drop("rank")
    score_sql = """aggregate(
        coalesce(moves, array()),
        vote_score,
        (score, move) -> score + IF(move.day <= day, move.change, 0)
    )"""
    daily_scores = (
        top_unchanged_posts.unionByName(posts.filter("moves IS NOT NULL"))
        .withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .selectExpr("day", "post_id", f"{score_sql} AS vote_score")
    )
    day_window = Window.partitionBy("post_id").orderBy("day")
    was_ranked_previous_day = F.lag("day").over(day_window) == F.date_sub("day", 1)
    previous_rank = F.when(
        was_ranked_previous_day, F.lag("rank").over(day_window)
    ).alias("previous_rank")
    ranked = top_per_group(daily_scores, ["day"], order, size)
    return ranked.select("day", "rank", "post_id", "vote_score", previous_rank)
