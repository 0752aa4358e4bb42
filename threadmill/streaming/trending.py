"""Trending posts, ranked by distinct upvoters over sliding event-time windows.

Late votes must never be dropped, so window state can never be evicted. The state is stored in
tables rather than in Spark's state store: a stateful query runs without adaptive query execution
and would process all the votes on a popular post in one task. The tables are range-partitioned
by ``window_start``, so a batch reads and writes only the windows near its votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.jobs.journal import VOTE_LOG, Journal
from threadmill.operators.constraints import accepted
from threadmill.operators.ranking import top_per_group
from threadmill.operators.votes import validate_votes
from threadmill.sources.changes import Change, append, delete, upsert
from threadmill.sources.dataset import Dataset
from threadmill.sources.ranges import RangePartitioning
from threadmill.sources.scratch import materialize
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream

RANKINGS = "trending_posts"
_UPVOTERS = "trending_upvoters"
_COUNTS = "trending_counts"
_JOURNAL = Journal("trending_votes", VOTE_LOG.schema)

_WINDOW_POST_KEY = ["window_start", "post_id"]
_WINDOW_VOTER_KEY = [*_WINDOW_POST_KEY, "user_id"]
_WINDOW_PARTITIONING = RangePartitioning("window_start", 16)


def stream_trending_posts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
    size: int = PAGE_SIZE,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Rank posts by distinct upvoters in each window, updating the ranks as late votes arrive."""

    def stage_batch(forum: Dataset, vote_log: DataFrame) -> Dataset:
        new_votes = _JOURNAL.unseen(forum, vote_log)
        validated = materialize(validate_votes(new_votes, forum.users, forum.posts))
        votes = accepted(validated).withColumn(
            "window_start", F.window("ts", window, slide).start
        )
        voters = materialize(_aggregate_voters(forum, votes))
        counts = materialize(_compute_updated_counts(forum, voters))
        changes = [
            append(_UPVOTERS, voters.filter("first_upvote").select(_WINDOW_VOTER_KEY)),
            upsert(_COUNTS, counts, _WINDOW_POST_KEY),
            *_build_ranking_changes(forum, counts, size),
        ]
        partitioned_changes = (
            change.kept_in(_WINDOW_PARTITIONING) for change in changes
        )
        return forum.stage([*partitioned_changes, *_JOURNAL.record(validated)])

    stream = LogStream(spark, source, target, arrivals, "trending", ["vote_log"])
    return stream.run(stage_batch).table(RANKINGS)


def _aggregate_voters(forum: Dataset, votes: DataFrame) -> DataFrame:
    """Count votes per window, post and user, flagging groups that contain their first upvote."""
    voters = votes.groupBy(_WINDOW_VOTER_KEY).agg(
        F.count("*").alias("vote_events"),
        F.expr("bool_or(direction = 1) AS first_upvote"),
    )
    if not forum.has(_UPVOTERS):
        return voters
    existing = forum.table_around(_UPVOTERS, votes).join(
        voters, _WINDOW_VOTER_KEY, "left_semi"
    )
    joined = voters.join(
        existing.withColumn("counted", F.lit(True)), _WINDOW_VOTER_KEY, "left"
    )
    return joined.withColumn("first_upvote", F.expr("first_upvote AND counted IS NULL"))


def _compute_updated_counts(forum: Dataset, voters: DataFrame) -> DataFrame:
    """Return updated totals for each (window, post) key in ``voters``."""
    counts = voters.selectExpr(
        *_WINDOW_POST_KEY, "bigint(first_upvote) AS upvoters", "vote_events"
    )
    if forum.has(_COUNTS):
        keys = voters.select(_WINDOW_POST_KEY).distinct()
        existing = forum.table_around(_COUNTS, voters).join(
            keys, _WINDOW_POST_KEY, "left_semi"
        )
        counts = counts.unionByName(existing)
    return counts.groupBy(_WINDOW_POST_KEY).agg(
        F.sum("upvoters").alias("upvoters"), F.sum("vote_events").alias("vote_events")
    )


def _build_ranking_changes(
    forum: Dataset, updates: DataFrame, size: int
) -> list[Change]:
    """Build the changes that replace the top ``size`` posts of each affected window.

    Counts never decrease, so only previously ranked posts and updated posts are candidates.
    """
    candidates = updates.filter("upvoters > 0")
    deletes = []
    if forum.has(RANKINGS):
        windows = updates.select("window_start").distinct()
        deletes = [delete(RANKINGS, windows)]
        existing = forum.table_around(RANKINGS, updates).join(
            windows, "window_start", "left_semi"
        )
        unchanged = existing.join(updates, _WINDOW_POST_KEY, "left_anti")
        candidates = candidates.unionByName(unchanged.drop("rank"))
    order = [F.desc("upvoters"), F.desc("post_id")]
    top_posts = top_per_group(candidates, ["window_start"], order, size).select(
        "window_start", "rank", "post_id", "upvoters", "vote_events"
    )
    return [*deletes, append(RANKINGS, materialize(top_posts))]
