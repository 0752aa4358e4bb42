"""Replay the four change logs to update all six tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import union_all
from threadmill.jobs.journal import DELETIONS, SESSION_LOG, SUBMISSIONS, VOTE_LOG, job
from threadmill.jobs.submissions import build_insert_changes
from threadmill.jobs.votes import build_vote_change
from threadmill.operators.change_logs import ChangeLogs, validate_change_logs
from threadmill.operators.deletes import (
    build_account_deletion_changes,
    build_content_deletion_changes,
)
from threadmill.operators.sessions import session_changes
from threadmill.schema import TABLES_BY_KIND

_JOURNALS = (SUBMISSIONS, VOTE_LOG, SESSION_LOG, DELETIONS)


def replay_change_logs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply interleaved inserts, votes, logins, logouts and deletions in arrival order.

    Deletions cascade immediately: the row's name and a deleted user's tokens become reusable, and
    later rows that reference it are rejected. Returns the ``outcome`` for each ``log`` and ``seq``.
    """
    with job(spark, source, target) as (logs, forum):
        unprocessed = {
            journal.log: journal.unseen(forum, logs.table(journal.log))
            for journal in _JOURNALS
        }
        validated, deleted = validate_change_logs(forum, ChangeLogs(**unprocessed))
        staged = forum.stage(
            [
                *build_insert_changes(validated.submissions, TABLES_BY_KIND, as_of),
                build_vote_change(forum, validated.vote_log),
                *session_changes(validated.session_log),
                *VOTE_LOG.record(validated.vote_log),
                *SESSION_LOG.record(validated.session_log),
                *DELETIONS.record(validated.deletions),
            ]
        )
        account_deletions = build_account_deletion_changes(staged, deleted["user"])
        forum = staged.commit(
            [
                *account_deletions,
                *build_content_deletion_changes(deleted["community"], deleted["post"]),
            ]
        )
    outcomes = (
        journal.outcomes(forum).withColumn("log", F.lit(journal.log))
        for journal in _JOURNALS
    )
    return union_all(outcomes).selectExpr(
        "log", "seq", "coalesce(kind, 'vote') AS kind", "outcome", "id AS new_id"
    )
