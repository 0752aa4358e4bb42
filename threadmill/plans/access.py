"""Queries that attribute requests to users and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.requests import decode, with_token
from threadmill.operators.sessions import (
    attribute,
    build_session_history,
    build_session_spans,
    get_session_users,
)
from threadmill.sources.dataset import Dataset


def decode_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct requests with their session token and form fields, excluding passwords."""
    decoded = decode(
        Dataset.open(spark, source).table("request_log").drop("ts").distinct()
    )
    return decoded.select("seq", "method", "path", "token", "malformed", "form.*")


def session_user(spark: SparkSession, source: str) -> DataFrame:
    """Return each stored session token with the user it belongs to."""
    forum = Dataset.open(spark, source)
    return get_session_users(forum.sessions, forum.users)


def attribute_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return each request with the user whose session was active when it arrived, if any."""
    forum = Dataset.open(spark, source)
    history = build_session_history(
        forum.sessions, forum.table("session_log"), forum.users
    )
    history_with_username = history.join(
        forum.users.selectExpr("id AS user_id", "username"), "user_id", "left"
    )
    requests = with_token(forum.table("request_log")).select("seq", "path", "token")
    return attribute(requests, history_with_username, "username").drop("token")


def session_lifetimes(spark: SparkSession, source: str) -> DataFrame:
    """Return every session that was ever active, with its start, end and request count."""
    forum = Dataset.open(spark, source)
    history = build_session_history(
        forum.sessions, forum.table("session_log"), forum.users
    )
    return build_session_spans(history, with_token(forum.table("request_log")))
