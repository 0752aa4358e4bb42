"""Jobs that upsert the vote log into the votes table and maintain its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.jobs.journal import VOTE_LOG, job
from threadmill.operators.constraints import accepted
from threadmill.operators.feeds import build_tally_table
from threadmill.operators.vote_timeline import build_vote_versions
from threadmill.operators.votes import (
    COUNTS,
    TALLIES,
    TALLY_INPUTS,
    adjust_tallies,
    validate_votes,
    merge_votes,
)
from threadmill.schema import VOTES
from threadmill.sources.changes import Change, replace, upsert, upsert_prefiltered
from threadmill.sources.dataset import Dataset
from threadmill.sources.ranges import POST_PARTITIONING
from threadmill.sources.scratch import materialize

_REPORT_TABLE = "tally_changes"


def build_vote_change(forum: Dataset, validated: DataFrame) -> Change:
    """Build the change that upserts the accepted rows of ``validated`` into the votes table.

    Votes are range-partitioned by ``post_id``. Only the affected partitions are read and written.
    """
    return build_vote_upsert(_merged(forum, validated))


def _merged(forum: Dataset, validated: DataFrame) -> DataFrame:
    accepted_votes = accepted(validated)
    return materialize(
        merge_votes(forum.table_around(VOTES.name, accepted_votes), accepted_votes)
    )


def build_vote_upsert(merged_votes: DataFrame) -> Change:
    """Build the votes upsert from the complete, unfiltered output of ``merge_votes``."""
    return upsert_prefiltered(
        VOTES.name, merged_votes.select(VOTES.columns), VOTES.key
    ).kept_in(POST_PARTITIONING)


def _validate_new_votes(forum: Dataset, vote_log: DataFrame) -> DataFrame:
    """Validate the vote events that ``forum`` has not processed yet."""
    return materialize(
        validate_votes(VOTE_LOG.unseen(forum, vote_log), forum.users, forum.posts)
    )


def stage_votes(forum: Dataset, vote_log: DataFrame) -> Dataset:
    """Stage the votes upsert and journal entries for a batch of vote events."""
    validated = _validate_new_votes(forum, vote_log)
    return forum.stage(
        [build_vote_change(forum, validated), *VOTE_LOG.record(validated)]
    )


def stage_tallied_votes(forum: Dataset, vote_log: DataFrame) -> Dataset:
    """Stage a batch of vote events and incrementally update the stored tallies.

    Tallies are fully recomputed only if they are missing or another job has made them stale.
    ``tally_changes`` is overwritten with the affected posts and their old and new scores.
    Replaying an already processed batch leaves that report unchanged.
    """
    if not forum.is_current(TALLIES, TALLY_INPUTS):
        forum = forum.stage(
            [
                replace(TALLIES, materialize(build_tally_table(forum))).kept_in(
                    POST_PARTITIONING
                )
            ]
        )
    validated = _validate_new_votes(forum, vote_log)
    if forum.has(_REPORT_TABLE) and validated.isEmpty():
        return forum
    merged_votes = _merged(forum, validated)
    tallies = forum.table_around(TALLIES, merged_votes)
    updated_tallies = materialize(adjust_tallies(tallies, merged_votes))
    return forum.stage(
        [
            build_vote_upsert(merged_votes),
            upsert(
                TALLIES, updated_tallies.select(tallies.columns), ["post_id"]
            ).kept_in(POST_PARTITIONING),
            replace(
                _REPORT_TABLE,
                updated_tallies.select(
                    "post_id", "old_score", *COUNTS, "changed_votes"
                ),
            ),
            *VOTE_LOG.record(validated),
        ]
    )


def upsert_votes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the vote log, keeping the latest valid vote per key, and return the votes table."""
    with job(spark, source, target) as (logs, forum):
        return stage_votes(forum, logs.table("vote_log")).commit().votes


def refresh_tallies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the stored tallies from the vote log and return a report of the affected posts."""
    with job(spark, source, target) as (logs, forum):
        return (
            stage_tallied_votes(forum, logs.table("vote_log"))
            .commit()
            .table(_REPORT_TABLE)
        )


def vote_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each vote's successive directions and their validity intervals (SCD Type 2)."""
    with job(spark, source, target) as (forum, output):
        versions = build_vote_versions(forum, forum.table("vote_log"))
        return output.commit([replace("vote_history", versions)]).table("vote_history")
