"""Track the session state of each login token across logins and logouts.

A *history* has one validated row per stored session, login and logout: ``token``, ``seq``,
``claims`` (false for a logout), ``user_id``, ``user_since`` (the seq after which that user
exists, null if never) and ``reason`` (null if the event opened or closed a session).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.frames import with_pushdown_barrier, union_all
from threadmill.operators.constraints import (
    accepted,
    assign_ids,
    exceeds_limits,
    build_lifetimes,
    apply_rejection_rules,
    filter_rejected,
    settle_claims,
)
from threadmill.operators.timeline import MIN_SEQ, Timeline
from threadmill.schema import SESSIONS
from threadmill.sources.changes import Change, append, delete
from threadmill.sources.scratch import materialize


def is_logged() -> Column:
    """Return whether a history row comes from a log rather than the stored sessions."""
    return F.col("seq") > MIN_SEQ


def get_session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Join each stored token to its user, dropping tokens without an existing user."""
    tokens = sessions.filter("token IS NOT NULL").selectExpr(
        "id AS session_id", "token", "user_id"
    )
    accounts = users.selectExpr(
        "id AS user_id",
        "username",
        "created_at AS user_created_at",
        "updated_at AS user_updated_at",
    )
    return tokens.join(accounts, "user_id").select(
        "session_id", "token", *accounts.columns
    )


def authenticate_requests(
    requests: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the stored session's ``user_id`` or a rejection ``reason``."""
    joined = requests.join(get_session_users(sessions, users), "token", "left")
    deduplicated = joined.groupBy(requests.columns).agg(
        F.min_by("user_id", "session_id").alias("user_id")
    )
    return apply_rejection_rules(
        deduplicated,
        no_token=F.expr("token IS NULL"),
        no_session=F.expr("user_id IS NULL"),
    )


def get_session_events(session_log: DataFrame) -> DataFrame:
    """Return the distinct login and logout events, with ``claims`` true for logins."""
    events = session_log.filter("kind IN ('login', 'logout')").distinct()
    return events.withColumn("claims", F.expr("kind = 'login'"))


def build_unresolved_history(
    sessions: DataFrame, events: DataFrame, users: DataFrame
) -> DataFrame:
    """Union stored sessions with ``events``, rejecting logins that are invalid in any token state.

    ``users`` is the output of ``build_lifetimes``. Each row gets its user's lifetime as
    ``user_since`` and ``user_until``.
    """
    stored_sessions = sessions.filter("token IS NOT NULL").select(
        "token", "user_id", F.lit(MIN_SEQ).alias("seq"), F.lit(True).alias("claims")
    )
    user_lifetimes = users.selectExpr(
        "id AS user_id", "born_seq AS user_since", "died_seq AS user_until"
    )
    is_login = F.col("claims") & is_logged()
    is_unknown_user = F.expr(
        "user_id IS NOT NULL AND (seq > user_since AND seq < user_until) IS NOT TRUE"
    )
    return apply_rejection_rules(
        union_all([events, stored_sessions]).join(user_lifetimes, "user_id", "left"),
        too_long=is_login & exceeds_limits(SESSIONS),
        unknown_parent=is_login & is_unknown_user,
    )


def build_session_history(
    sessions: DataFrame, session_log: DataFrame, users: DataFrame
) -> DataFrame:
    """Materialize the history from the login service's log. Any logout ends an active session."""
    events = build_unresolved_history(
        sessions, get_session_events(session_log), build_lifetimes(users)
    )
    return materialize(settle_claims(events, Timeline.of(session_log, "token")))


def resolve_logout_requests(unresolved: DataFrame) -> DataFrame:
    """Resolve the output of ``build_unresolved_history``, letting only existing users log out.

    A stored session cannot be closed before its user signs up. A session without a user can never
    be closed, so it blocks all later logins with its token. Accepted logouts get their ``user_id``.
    """
    # Exclude already rejected rows from the windows: failed logins all share a null token.
    unresolved = materialize(unresolved)
    timeline = Timeline.of(accepted(unresolved), "token")
    stored_user_since = {"_since": F.when(~is_logged(), F.col("user_since"))}
    events = timeline.previous(accepted(unresolved), stored_user_since, tie="claims")
    events = apply_rejection_rules(
        events, unauthorized=F.expr("NOT claims AND seq <= _since")
    )
    resolved = timeline.staged(settle_claims(events, timeline))

    opens_session_sql = "claims AND reason IS NULL"
    owner_columns = {
        "_holder": F.expr(f"IF({opens_session_sql}, user_id, NULL)"),
        "_stuck": F.expr(f"IF({opens_session_sql} AND user_since IS NULL, true, NULL)"),
    }
    reason = F.expr(
        """CASE WHEN reason IS NULL AND _stuck THEN IF(claims, 'duplicate', 'unauthorized')
                WHEN reason = 'not_live' THEN 'unauthorized'
                ELSE reason END"""
    )
    return (
        timeline.previous(resolved, owner_columns, tie="claims")
        .withColumn("reason", reason)
        .withColumn(
            "user_id", F.expr("IF(claims, user_id, IF(reason IS NULL, _holder, NULL))")
        )
        .drop("_since", "_holder", "_stuck")
        .unionByName(filter_rejected(unresolved))
    )


def attribute(
    requests: DataFrame, history: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate requests and as-of join each to its token's active session to add ``user_id``.

    The session state just before the request applies. ``extra_columns`` are additional history
    columns to include. All added columns are null unless the request has an active session of an
    existing user. Requests and history are merged along a ``Timeline``, so the cost is linear even
    if one token accounts for most of the traffic. Requests without a token skip the sort.
    """
    session_columns = ["user_id", *extra_columns]
    changes = accepted(history).select(
        "token",
        "seq",
        F.lit(True).alias("_is_change"),
        F.struct("claims", "user_since", *session_columns).alias("_session"),
    )
    deduplicated = with_pushdown_barrier(requests.distinct()).withColumn(
        "_is_change", F.lit(False)
    )
    events = union_all([deduplicated.filter("token IS NOT NULL"), changes])
    timeline = Timeline.of(union_all([requests, changes]), "token")
    merged = timeline.previous(
        events, {"_session": F.col("_session")}, tie="_is_change"
    )
    is_authenticated_sql = "_session.claims AND _session.user_since < seq"
    return union_all(
        [merged.filter("NOT _is_change"), deduplicated.filter("token IS NULL")]
    ).selectExpr(
        *requests.columns,
        *(
            f"IF({is_authenticated_sql}, _session.{name}, NULL) AS {name}"
            for name in session_columns
        ),
    )


def build_session_spans(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per session in a history, with its start, end and request count.

    A token's accepted events alternate between login and logout. Their running count is therefore
    odd while a session is active, and halving it gives the session's index.
    """
    requests = requests.select("token", "seq")
    changes = accepted(history).withColumn("events", F.lit(1))
    timeline = Timeline.of(union_all([requests, changes]), "token")
    events = union_all(
        [
            with_pushdown_barrier(requests).filter("token IS NOT NULL").distinct(),
            changes,
        ]
    )
    running_counts = timeline.sum_before(
        events, {"events": F.col("events")}, tie="claims"
    )
    session_number = F.expr("int(coalesce(events, 0) DIV 2) + 1 AS session_number")
    return (
        running_counts.filter("claims OR events % 2 = 1")
        .groupBy("token", session_number)
        .agg(
            F.expr("max(user_id) FILTER (WHERE claims) AS user_id"),
            F.expr(f"max(seq) FILTER (WHERE claims AND seq > {MIN_SEQ}) AS opened_seq"),
            F.expr("max(ts) FILTER (WHERE claims) AS opened_at"),
            F.expr("max(seq) FILTER (WHERE NOT claims) AS closed_seq"),
            F.expr("max(ts) FILTER (WHERE NOT claims) AS closed_at"),
            F.expr("count_if(claims IS NULL) AS request_count"),
        )
    )


def assign_session_ids(history: DataFrame, last_id: int) -> DataFrame:
    """Return the logged history rows, assigning an ``id`` to each login that opened a session."""
    return assign_ids(history.filter(is_logged()), last_id, inserts=F.col("claims"))


def session_changes(events_with_ids: DataFrame) -> list[Change]:
    """Convert the output of ``assign_session_ids`` into changes to the sessions table."""
    accepted_events = accepted(events_with_ids)
    last_event = F.expr(
        "max_by(struct(id, user_id, claims), struct(seq, claims)) AS last"
    )
    active_sessions = (
        accepted_events.groupBy("token").agg(last_event).filter("last.claims")
    )
    return [
        delete(
            SESSIONS.name,
            accepted_events.filter("NOT claims").select("token").distinct(),
        ),
        append(
            SESSIONS.name,
            active_sessions.select("last.id", "last.user_id", "token"),
            accepted_events,
        ),
    ]
