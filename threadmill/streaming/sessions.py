"""Streaming jobs that process logins and logouts and attribute requests to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.jobs.journal import SESSION_LOG, drop_processed_rows
from threadmill.jobs.sessions import (
    build_session_changes,
    build_new_session_history,
    stage_session_log,
)
from threadmill.operators.inserts import filter_by_kind
from threadmill.operators.requests import with_token
from threadmill.operators.sessions import attribute
from threadmill.session import map_concurrently, run_concurrently
from threadmill.sources.changes import append, upsert
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream

ATTRIBUTED_REQUESTS = "attributed_requests"
USER_TRAFFIC = "user_traffic"


def stream_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Maintain the sessions table and return each active token with its user and login seq."""
    stream = LogStream(spark, source, target, arrivals, "sessions", ["session_log"])
    forum = stream.run(stage_session_log)
    logins = filter_by_kind(forum.table(SESSION_LOG.accepted_table), "login")
    active_sessions = forum.sessions.filter("token IS NOT NULL")
    with_logins = active_sessions.join(
        logins.selectExpr("id", "seq AS opened_seq"), "id", "left"
    )
    return with_logins.select("token", "user_id", "opened_seq")


def stream_attribute_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Append each incoming request with its user, if any, and maintain per-user running totals."""
    logs = ["request_log", "session_log"]
    stream = LogStream(spark, source, target, arrivals, "attribution", logs)
    return stream.run_in_step(_stage_attribution).table(USER_TRAFFIC)


def _stage_attribution(
    forum: Dataset, request_log: DataFrame, session_log: DataFrame
) -> Dataset:
    # Materialize the inputs first, since each use of the batch rereads all columns of both logs.
    inputs = [with_token(request_log).drop("body"), session_log]
    requests, session_log = map_concurrently(forum.spark, materialize, inputs)
    if forum.has(ATTRIBUTED_REQUESTS):
        requests = drop_processed_rows(requests, forum.table(ATTRIBUTED_REQUESTS))
    history = build_new_session_history(forum, session_log, requests)
    attributed, session_changes = run_concurrently(
        forum.spark,
        lambda: materialize(attribute(requests, history).drop("token")),
        lambda: build_session_changes(forum, history),
    )
    traffic_upsert = upsert(
        USER_TRAFFIC, _compute_user_traffic(forum, attributed), ["user_id"]
    )
    return forum.stage(
        [*session_changes, append(ATTRIBUTED_REQUESTS, attributed), traffic_upsert]
    )


def _compute_user_traffic(forum: Dataset, attributed: DataFrame) -> DataFrame:
    """Return updated running totals for the users with requests in ``attributed``."""
    traffic = attributed.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "1L AS request_count",
        "IF(method = 'POST', 1L, 0L) AS write_count",
        "seq AS first_seq",
        "seq AS last_seq",
        "path AS last_path",
    )
    if forum.has(USER_TRAFFIC):
        affected_users = traffic.select("user_id").distinct()
        existing_totals = forum.table(USER_TRAFFIC).join(
            affected_users, "user_id", "left_semi"
        )
        traffic = traffic.unionByName(existing_totals)
    return traffic.groupBy("user_id").agg(
        F.sum("request_count").alias("request_count"),
        F.sum("write_count").alias("write_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_path", "last_seq").alias("last_path"),
    )
