"""Jobs that apply raw web requests to the tables, for a single route or the full write path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import union_all
from threadmill.jobs.journal import REQUESTS, SESSION_LOG, job
from threadmill.jobs.votes import build_vote_change
from threadmill.operators.constraints import (
    accepted,
    build_lifetimes,
    filter_rejected,
    with_outcome,
)
from threadmill.operators.inserts import (
    select_accepted_rows,
    filter_by_kind,
    with_timestamps,
)
from threadmill.operators.requests import (
    CREATE_COMMENT,
    CREATE_POST,
    LOGIN,
    LOGOUT,
    PROTECTED_ROUTES,
    SIGNUP,
    VOTE,
    WRITE_ROUTES,
    Route,
    decode,
    is_route,
    with_form_values,
    with_token,
)
from threadmill.operators.sessions import (
    attribute,
    authenticate_requests,
    get_session_events,
    assign_session_ids,
    session_changes,
    build_session_history,
    resolve_logout_requests,
    build_unresolved_history,
)
from threadmill.operators.write_requests import (
    validate_all_requests,
    validate_comment_requests,
    validate_logins,
    validate_post_requests,
    validate_signups,
    validate_vote_requests,
)
from threadmill.schema import COMMENTS, COMMUNITIES, POSTS, SESSIONS, USERS, Table
from threadmill.sources.changes import Change, append, replace
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize


def _get_unprocessed_requests(
    forum: Dataset, request_log: DataFrame, *routes: Route
) -> DataFrame:
    return REQUESTS.unseen(forum, request_log.filter(is_route(*routes)))


def _get_requests_with_user(logs: Dataset, forum: Dataset, route: Route) -> DataFrame:
    """Decode a route's unprocessed requests and resolve their users from the source's sessions."""
    history = build_session_history(
        logs.sessions, logs.table("session_log"), forum.users
    )
    return attribute(
        decode(_get_unprocessed_requests(forum, logs.table("request_log"), route)),
        history,
    )


def _build_insert_change(validated: DataFrame, table: Table) -> Change:
    return append(
        table.name,
        select_accepted_rows(with_timestamps(with_form_values(validated)), table),
    )


def _get_route_outcomes(forum: Dataset, route: Route) -> DataFrame:
    return with_timestamps(
        with_form_values(REQUESTS.outcomes(forum).filter(is_route(route)))
    )


def _null_unless_accepted(*columns: str) -> list[str]:
    return [f"IF(reason IS NULL, {column}, NULL) AS {column}" for column in columns]


def filter_authenticated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Authenticate requests to protected routes against the stored sessions.

    The decoded requests are split between ``allowed_requests`` and ``refused_requests``.
    """
    with job(spark, source, target) as (forum, output):
        requests = decode(
            forum.table("request_log").filter(is_route(*PROTECTED_ROUTES))
        )
        validated = materialize(
            authenticate_requests(requests, forum.sessions, forum.users).drop("token")
        )
        tables = {
            "allowed_requests": accepted(validated),
            "refused_requests": filter_rejected(validated),
        }
        output = output.commit(replace(name, df) for name, df in tables.items())
    outcomes = with_outcome(union_all(map(output.table, tables)), "allowed")
    return outcomes.select("seq", "method", "path", "outcome", "user_id")


def stage_signups(forum: Dataset, request_log: DataFrame) -> Dataset:
    """Stage user inserts and journal entries for the signups ``forum`` has not processed yet."""
    validated = validate_signups(
        forum, decode(_get_unprocessed_requests(forum, request_log, SIGNUP)).distinct()
    )
    return forum.stage(
        [_build_insert_change(validated, USERS), *REQUESTS.record(validated)]
    )


def signup_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create users from signup requests, rejecting malformed bodies and duplicate usernames."""
    with job(spark, source, target) as (logs, forum):
        forum = stage_signups(forum, logs.table("request_log")).commit()
    return _get_route_outcomes(forum, SIGNUP).select(
        "seq", "username", "outcome", "id", "created_at"
    )


def login_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match login requests to users by username and insert a session for each successful login."""
    with job(spark, source, target) as (logs, forum):
        requests = decode(
            _get_unprocessed_requests(forum, logs.table("request_log"), LOGIN)
        ).distinct()
        validated = validate_logins(forum, requests, logs.table("session_log"))
        insert_change = append(SESSIONS.name, select_accepted_rows(validated, SESSIONS))
        forum = forum.commit([insert_change, *REQUESTS.record(validated)])
    outcomes = _get_route_outcomes(forum, LOGIN)
    return outcomes.selectExpr("seq", "user_id", "token", "outcome", "id AS session_id")


def logout_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """End the session for each logout request's token, applying interleaved logins as well."""
    with job(spark, source, target) as (logs, forum):
        logins = SESSION_LOG.unseen(
            forum, filter_by_kind(logs.table("session_log"), "login")
        )
        logouts = with_token(
            _get_unprocessed_requests(forum, logs.table("request_log"), LOGOUT)
        ).drop("body")
        events = [
            get_session_events(logins),
            logouts.distinct().withColumn("claims", F.lit(False)),
        ]
        unresolved_history = build_unresolved_history(
            forum.sessions, union_all(events), build_lifetimes(forum.users)
        )
        history_with_ids = assign_session_ids(
            resolve_logout_requests(unresolved_history), forum.last_id(SESSIONS.name)
        )
        forum = forum.commit(
            [
                *session_changes(history_with_ids),
                *SESSION_LOG.record(history_with_ids.filter("claims")),
                *REQUESTS.record(history_with_ids.filter("NOT claims")),
            ]
        )
    outcomes = REQUESTS.outcomes(forum, success="ended").filter(is_route(LOGOUT))
    return outcomes.select("seq", "token", "outcome", "user_id")


def vote_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert valid vote requests from authenticated users and return the updated votes table."""
    with job(spark, source, target) as (logs, forum):
        validated = validate_vote_requests(
            _get_requests_with_user(logs, forum, VOTE), forum.posts
        )
        return forum.commit(
            [build_vote_change(forum, validated), *REQUESTS.record(validated)]
        ).votes


def post_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append valid link submissions from authenticated users to the posts table."""
    with job(spark, source, target) as (logs, forum):
        validated = validate_post_requests(
            forum, _get_requests_with_user(logs, forum, CREATE_POST)
        )
        forum = forum.commit(
            [_build_insert_change(validated, POSTS), *REQUESTS.record(validated)]
        )
    post_columns = _null_unless_accepted(
        "id", "community_id", "title", "url", "created_at"
    )
    return _get_route_outcomes(forum, CREATE_POST).selectExpr(
        "seq", "user_id", "outcome", *post_columns
    )


def comment_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append valid comment requests from authenticated users to the comments table."""
    with job(spark, source, target) as (logs, forum):
        requests = _get_requests_with_user(logs, forum, CREATE_COMMENT)
        validated = validate_comment_requests(forum, requests, forum.posts)
        forum = forum.commit(
            [_build_insert_change(validated, COMMENTS), *REQUESTS.record(validated)]
        )
    comment_columns = _null_unless_accepted("id", "post_id", "text", "created_at")
    return _get_route_outcomes(forum, CREATE_COMMENT).selectExpr(
        "seq", "user_id", "outcome", *comment_columns
    )


def validate_new_requests(
    forum: Dataset, request_log: DataFrame, session_log: DataFrame
) -> DataFrame:
    """Validate the write requests that ``forum`` has not processed yet, in arrival order."""
    return validate_all_requests(
        forum, _get_unprocessed_requests(forum, request_log, *WRITE_ROUTES), session_log
    )


def build_request_changes(forum: Dataset, validated: DataFrame) -> list[Change]:
    """Build the changes to all six tables and the journal from validated write requests."""
    return [
        *forum.adopt([COMMUNITIES.name]),
        _build_insert_change(validated.filter(is_route(SIGNUP)), USERS),
        *session_changes(validated.filter(is_route(LOGIN, LOGOUT))),
        _build_insert_change(validated.filter(is_route(CREATE_POST)), POSTS),
        _build_insert_change(validated.filter(is_route(CREATE_COMMENT)), COMMENTS),
        build_vote_change(forum, validated.filter(is_route(VOTE))),
        *REQUESTS.record(validated),
    ]


def replay_request_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the site's full write path, applying every request as if served in arrival order."""
    with job(spark, source, target) as (logs, forum):
        validated = validate_new_requests(
            forum, logs.table("request_log"), logs.table("session_log")
        )
        forum = forum.commit(build_request_changes(forum, validated))
    outcomes = REQUESTS.outcomes(forum)
    return outcomes.selectExpr(
        "seq", "path", "reason IS NULL AS accepted", "id AS new_id"
    )
