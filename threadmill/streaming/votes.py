"""Streaming jobs that maintain votes and the feed rankings derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmill.defaults import PAGE_SIZE
from threadmill.jobs.votes import stage_tallied_votes, stage_votes
from threadmill.operators.feeds import rank_feeds, get_scores_from_tallies
from threadmill.operators.votes import COUNTS, TALLIES
from threadmill.sources.changes import replace
from threadmill.sources.dataset import Dataset
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream


def stream_votes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Maintain the latest vote per user and post, regardless of how late votes arrive."""
    return (
        LogStream(spark, source, target, arrivals, "votes", ["vote_log"])
        .run(stage_votes)
        .votes
    )


def stream_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain the tallies and the top and hot feeds as votes are cast and changed."""
    stream = LogStream(spark, source, target, arrivals, "feed", ["vote_log"])

    def stage_batch(forum: Dataset, vote_log: DataFrame) -> Dataset:
        staged = stage_tallied_votes(forum, vote_log)
        scored = get_scores_from_tallies(staged.table(TALLIES), as_of)
        ranked = rank_feeds(scored, ("top", "hot"), size)
        pages = ranked.select("sort_method", "rank", "post_id", *COUNTS)
        return staged.stage([replace("feeds", pages)])

    return stream.run(stage_batch).table("feeds")
