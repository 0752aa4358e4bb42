"""Jobs that apply the login service's log to the sessions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.frames import filter_by_batch_keys, union_all
from threadmill.jobs.journal import SESSION_LOG, job
from threadmill.operators.constraints import accepted, validate_foreign_keys
from threadmill.operators.inserts import filter_by_kind
from threadmill.operators.sessions import (
    assign_session_ids,
    session_changes,
    build_session_history,
)
from threadmill.schema import SESSIONS
from threadmill.sources.changes import Change, delete
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize


def build_new_session_history(
    forum: Dataset, session_log: DataFrame, *requests: DataFrame
) -> DataFrame:
    """Build the session history for the log rows that ``forum`` has not processed yet.

    The history covers only the tokens that appear in those rows or in ``requests``.
    """
    new_events = SESSION_LOG.unseen(forum, session_log)
    sessions = filter_by_batch_keys(
        forum.sessions, "token", union_all([new_events, *requests]), "token"
    )
    return build_session_history(sessions, new_events, forum.users)


def build_session_changes(forum: Dataset, history: DataFrame) -> list[Change]:
    """Build the session changes and journal entries for the logins and logouts in ``history``."""
    history_with_ids = assign_session_ids(history, forum.last_id(SESSIONS.name))
    return [*session_changes(history_with_ids), *SESSION_LOG.record(history_with_ids)]


def stage_session_log(forum: Dataset, session_log: DataFrame) -> Dataset:
    """Stage the logins and logouts that ``forum`` has not processed yet."""
    return forum.stage(
        build_session_changes(forum, build_new_session_history(forum, session_log))
    )


def insert_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert a session per login event. A user may have many sessions, but tokens are unique."""
    with job(spark, source, target) as (logs, forum):
        forum = stage_session_log(
            forum, filter_by_kind(logs.table("session_log"), "login")
        ).commit()
    logins = filter_by_kind(SESSION_LOG.outcomes(forum), "login")
    return logins.select("seq", "token", "user_id", "outcome", "id")


def delete_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the sessions whose token matches a logout event and return the remaining sessions."""
    with job(spark, source, target) as (logs, forum):
        logouts = SESSION_LOG.unseen(
            forum, filter_by_kind(logs.table("session_log"), "logout")
        )
        active_tokens = forum.sessions.selectExpr("token AS id")
        validated = materialize(
            validate_foreign_keys(
                logouts.distinct(), {"token": active_tokens}, "not_live"
            )
        )
        delete_change = delete(
            SESSIONS.name, accepted(validated).select("token").distinct()
        )
        return forum.commit([delete_change, *SESSION_LOG.record(validated)]).sessions
