"""Validate the site's write requests, processing a whole log in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import filter_by_batch_keys, union_all
from threadmill.operators.constraints import (
    assign_ids,
    reject_duplicate_keys,
    validate_foreign_keys,
    exceeds_limits,
    build_lifetimes,
    apply_rejection_rules,
)
from threadmill.operators.inserts import validate_inserts, filter_by_kind
from threadmill.operators.names import with_name_owner
from threadmill.operators.requests import (
    CONTENT_ROUTES,
    CREATE_COMMENT,
    CREATE_POST,
    LOGIN,
    LOGOUT,
    SIGNUP,
    VOTE,
    WRITE_ROUTES,
    decode,
    is_route,
    with_form_values,
)
from threadmill.operators.sessions import (
    attribute,
    assign_session_ids,
    resolve_logout_requests,
    build_unresolved_history,
)
from threadmill.schema import COMMENTS, POSTS, SESSIONS, USERS, Table
from threadmill.session import run_concurrently
from threadmill.sources.scratch import materialize


def _validate_body(requests: DataFrame) -> DataFrame:
    return apply_rejection_rules(requests, malformed=F.col("malformed"))


def _validate_sender(attributed_requests: DataFrame) -> DataFrame:
    return apply_rejection_rules(
        _validate_body(with_form_values(attributed_requests)),
        unauthorized=F.expr("user_id IS NULL"),
    )


def _is_overlong(requests: DataFrame, table: Table) -> Column:
    return (
        F.col("overlong") if "overlong" in requests.columns else exceeds_limits(table)
    )


def _drop_text_fields(requests: DataFrame) -> DataFrame:
    """Null out the title, link and comment of decoded requests, keeping an ``overlong`` flag."""
    form = F.col("form")
    for field_name in (*POSTS.limits, *COMMENTS.limits):
        form = form.withField(field_name, F.lit(None).cast("string"))
    is_overlong = F.when(is_route(CREATE_POST), exceeds_limits(POSTS))
    updated_columns = {
        "form": form,
        "overlong": is_overlong.otherwise(exceeds_limits(COMMENTS)),
    }
    return (
        with_form_values(requests)
        .withColumns(updated_columns)
        .select(*requests.columns, "overlong")
    )


def _assign_request_ids(forum: Forum, validated: DataFrame, table: Table) -> DataFrame:
    """Assign ids, dropping text columns duplicated in ``form`` to avoid sorting both copies."""
    return assign_ids(validated.drop(*table.limits), forum.last_id(table.name))


def validate_signups(forum: Forum, requests: DataFrame) -> DataFrame:
    """Validate decoded signups and assign a user ``id`` to each accepted one."""
    requests_with_username = _validate_body(requests).withColumn(
        "username", F.col("form.username")
    )
    return validate_inserts(forum, requests_with_username, USERS)


def identify_logins(
    requests: DataFrame, session_log: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve each decoded login's username to a ``user_id`` and add the issued ``token``.

    ``users`` is the output of ``build_lifetimes`` with usernames. Passwords are checked by the
    login service: a login in its log with the request's seq means the password was correct.
    """
    requests_with_username = (
        _validate_body(requests)
        .withColumn("username", F.col("form.username"))
        .drop("token")
    )
    issued_tokens = (
        filter_by_kind(session_log, "login").select("seq", "token").distinct()
    )
    logins = (
        with_name_owner(requests_with_username, "username", users, "username")
        .withColumn("user_id", F.expr("IF(holder.born_seq < seq, holder.id, NULL)"))
        .drop("holder", "username")
        .join(issued_tokens, "seq", "left")
    )
    return apply_rejection_rules(
        logins,
        unknown_user=F.expr("user_id IS NULL"),
        wrong_password=F.expr("token IS NULL"),
        too_long=exceeds_limits(SESSIONS),
    )


def validate_logins(
    forum: Forum, requests: DataFrame, session_log: DataFrame
) -> DataFrame:
    """Validate decoded logins and assign session ids, assuming no intervening logouts."""
    logins = identify_logins(
        requests, session_log, build_lifetimes(forum.users, None, "username")
    )
    validated = reject_duplicate_keys(
        materialize(logins), F.col("token"), forum.sessions
    )
    return assign_ids(validated, forum.last_id(SESSIONS.name))


def validate_vote_requests(
    attributed_requests: DataFrame, posts: DataFrame
) -> DataFrame:
    """Validate decoded vote requests that already have their sender's ``user_id``."""
    validated = apply_rejection_rules(
        _validate_sender(attributed_requests),
        bad_direction=F.expr("direction IS NULL"),
        missing_value=F.expr("form.post_id IS NULL"),
        unknown_parent=F.expr("post_id IS NULL"),
    )
    return materialize(validate_foreign_keys(validated, {"post_id": posts}))


def validate_post_requests(forum: Forum, attributed_requests: DataFrame) -> DataFrame:
    """Validate decoded link submissions and assign a post ``id`` to each accepted one."""
    validated = apply_rejection_rules(
        _validate_sender(attributed_requests),
        missing_community=F.expr("coalesce(form.community_id, '') = ''"),
        too_long=_is_overlong(attributed_requests, POSTS),
        unknown_parent=F.expr("community_id IS NULL"),
    )
    validated = validate_foreign_keys(validated, {"community_id": forum.communities})
    return _assign_request_ids(forum, validated, POSTS)


def validate_comment_requests(
    forum: Forum, attributed_requests: DataFrame, posts: DataFrame
) -> DataFrame:
    """Validate decoded comments and assign an ``id`` to each accepted one. The post is optional."""
    validated = apply_rejection_rules(
        _validate_sender(attributed_requests),
        too_long=_is_overlong(attributed_requests, COMMENTS),
        unknown_parent=F.expr("form.post_id IS NOT NULL AND post_id IS NULL"),
    )
    validated = validate_foreign_keys(validated, {"post_id": posts})
    return _assign_request_ids(forum, validated, COMMENTS)


def validate_all_requests(
    forum: Forum, request_log: DataFrame, session_log: DataFrame
) -> DataFrame:
    """Validate all write requests as if the site had processed them sequentially, in seq order.

    No per-request loop is needed because the dependencies are acyclic: signups create users, users
    open sessions, sessions create posts, and posts receive votes and comments. Each stage is
    resolved for the whole log, and the next only checks whether a row existed at a request's seq.
    """
    requests = materialize(
        decode(request_log.filter(is_route(*WRITE_ROUTES))).distinct()
    )

    signups = validate_signups(forum, requests.filter(is_route(SIGNUP)))
    users = build_lifetimes(forum.users, signups, "username")

    logins = identify_logins(requests.filter(is_route(LOGIN)), session_log, users)
    logouts = _validate_body(requests.filter(is_route(LOGOUT)))
    events = union_all([logins, logouts]).withColumn("claims", is_route(LOGIN))
    referenced_sessions = filter_by_batch_keys(
        forum.sessions, "token", union_all([session_log, requests]), "token"
    )
    history = materialize(
        resolve_logout_requests(
            build_unresolved_history(referenced_sessions, events, users)
        )
    )

    sessions, content = run_concurrently(
        requests.sparkSession,
        lambda: assign_session_ids(history, forum.last_id(SESSIONS.name)),
        lambda: _validate_content_requests(
            forum, requests.filter(is_route(*CONTENT_ROUTES)), history
        ),
    )
    return union_all([signups, sessions, content])


def _validate_content_requests(
    forum: Forum, requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Attribute and validate content requests, joining the text back after ids are assigned."""
    attributed_requests = materialize(attribute(_drop_text_fields(requests), history))
    new_posts = validate_post_requests(
        forum, attributed_requests.filter(is_route(CREATE_POST))
    )
    posts = build_lifetimes(forum.posts, new_posts)
    comments, votes = run_concurrently(
        attributed_requests.sparkSession,
        lambda: validate_comment_requests(
            forum, attributed_requests.filter(is_route(CREATE_COMMENT)), posts
        ),
        lambda: validate_vote_requests(
            attributed_requests.filter(is_route(VOTE)), posts
        ),
    )
    forms = requests.filter(is_route(CREATE_POST, CREATE_COMMENT)).select("seq", "form")
    posts_and_comments = (
        union_all([new_posts, comments]).drop("form").join(forms, "seq")
    )
    return union_all([materialize(posts_and_comments), votes])
