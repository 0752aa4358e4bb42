"""Validate interleaved inserts, votes, logins, logouts and deletions as if applied sequentially.

Ids are never reused, so a row's lifetime is a single ``seq`` interval. Once a table's lifetimes
are known, all references to it are validated with a join. There are two circular dependencies: a
deletion releases a name, or a user's tokens, for later rows, but which row it deletes depends on
the rows accepted before it. Both are resolved by revalidating until the releases reach a fixed
point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import prepare_for_skew_join, union_all
from threadmill.functions.values import name_key
from threadmill.operators.constraints import (
    accepted,
    assign_ids,
    build_lifetimes,
    apply_rejection_rules,
    settle_claims,
)
from threadmill.operators.deletes import DELETABLE_KINDS, get_deletion_requests
from threadmill.operators.inserts import (
    validate_values,
    validate_inserts,
    filter_by_kind,
)
from threadmill.operators.ranking import with_position
from threadmill.operators.sessions import (
    get_session_events,
    assign_session_ids,
    build_unresolved_history,
)
from threadmill.operators.timeline import MAX_SEQ, Timeline
from threadmill.operators.votes import validate_votes
from threadmill.schema import (
    COMMENTS,
    COMMUNITIES,
    TABLES_BY_KIND,
    POSTS,
    SESSIONS,
    USERS,
)
from threadmill.session import map_concurrently, run_concurrently
from threadmill.sources.scratch import materialize


@dataclass(frozen=True)
class ChangeLogs:
    """The four change logs, which share one ``seq`` counter."""

    submissions: DataFrame
    vote_log: DataFrame
    session_log: DataFrame
    deletions: DataFrame


def validate_change_logs(
    forum: Forum, logs: ChangeLogs
) -> tuple[ChangeLogs, dict[str, DataFrame]]:
    """Return the deduplicated logs with validation results, and the deleted ids by kind."""
    spark = logs.submissions.sparkSession
    (new_users, users), (new_communities, communities) = map_concurrently(
        spark,
        lambda kind: _validate_named_submissions(forum, logs, kind),
        ("user", "community"),
    )
    parents = {USERS.name: users, COMMUNITIES.name: communities}
    new_posts = validate_inserts(
        forum, filter_by_kind(logs.submissions, "post").distinct(), POSTS, parents
    )
    posts = parents[POSTS.name] = _post_lifetimes(
        forum, new_posts, communities, logs.deletions
    )

    comments = filter_by_kind(logs.submissions, "comment").distinct()
    new_comments, votes, sessions = run_concurrently(
        spark,
        lambda: validate_inserts(forum, comments, COMMENTS, parents),
        lambda: materialize(validate_votes(logs.vote_log, users, posts)),
        lambda: _validate_sessions(forum, logs.session_log, users),
    )
    deleted = {
        "user": _filter_deleted(users),
        "community": _filter_deleted(communities),
        "post": _filter_deleted(posts),
    }
    inserts = [new_users, new_communities, new_posts, new_comments]
    validated = ChangeLogs(
        submissions=union_all(
            [*inserts, _reject_unknown_kinds(logs.submissions, *TABLES_BY_KIND)]
        ),
        vote_log=votes,
        session_log=union_all(
            [sessions, _reject_unknown_kinds(logs.session_log, "login", "logout")]
        ),
        deletions=_validate_deletions(logs.deletions, union_all(deleted.values())),
    )
    return validated, deleted


def _reject_unknown_kinds(log: DataFrame, *kinds: str) -> DataFrame:
    return apply_rejection_rules(
        log.filter(~F.col("kind").isin(*kinds)).distinct(), unknown_kind=F.lit(True)
    )


def _filter_deleted(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.filter(F.col("died_seq") < MAX_SEQ)


def _find_first_deletions(
    lifetimes: DataFrame, deletions: DataFrame, *columns: str
) -> DataFrame:
    """Return the ``seq`` of the first deletion request after each row's creation."""
    applicable = deletions.join(lifetimes, "id").filter("seq > born_seq")
    return applicable.groupBy("id", *columns).agg(F.min("seq").alias("seq"))


def _with_deletion_seq(lifetimes: DataFrame, deletions: DataFrame) -> DataFrame:
    joined = lifetimes.join(_find_first_deletions(lifetimes, deletions), "id", "left")
    return materialize(
        joined.selectExpr("id", "born_seq", "least(died_seq, seq) AS died_seq")
    )


def _post_lifetimes(
    forum: Forum, new_posts: DataFrame, communities: DataFrame, deletions: DataFrame
) -> DataFrame:
    deleted_communities = _filter_deleted(communities).selectExpr(
        "id AS community_id", "died_seq AS closed_seq"
    )
    lifetimes = build_lifetimes(forum.posts, new_posts, "community_id").join(
        deleted_communities, "community_id", "left"
    )
    lifetimes = lifetimes.selectExpr(
        "id", "born_seq", "least(died_seq, closed_seq) AS died_seq"
    )
    return _with_deletion_seq(lifetimes, get_deletion_requests(deletions, "post"))


def _iterate_to_fixed_point(
    validate: Callable[..., DataFrame],
    get_releases: Callable[[DataFrame], DataFrame],
    *prev_releases: DataFrame,
) -> DataFrame:
    """Revalidate with the releases derived from the previous pass until they stop changing.

    A release depends only on earlier events, so each pass corrects the earliest incorrect release
    of the previous one and the iteration converges to the sequential result.
    """
    while True:
        validated = validate(*prev_releases)
        releases = materialize(get_releases(validated))
        release_counts = (
            union_all([releases, *prev_releases]).groupBy(releases.columns).count()
        )
        if release_counts.filter("count = 1").isEmpty():
            return validated
        prev_releases = (releases,)


def _resolve_claims_with_releases(
    claims: DataFrame, timeline: Timeline, *releases: DataFrame
) -> DataFrame:
    release_events = (rows.withColumn("claims", F.lit(False)) for rows in releases)
    return settle_claims(union_all([claims, *release_events]), timeline)


def _validate_named_submissions(
    forum: Forum, logs: ChangeLogs, kind: str
) -> tuple[DataFrame, DataFrame]:
    """Return the validated user or community submissions and that table's row lifetimes.

    The full set of claims is validated at most twice. Each time a name is claimed, released and
    reclaimed within the batch, an extra pass is needed, but it processes only conflicting claims.
    """
    table = TABLES_BY_KIND[kind]
    existing = forum.table(table.name)
    deletions = get_deletion_requests(logs.deletions, kind)
    claims = _build_name_claims(
        existing, filter_by_kind(logs.submissions, kind).distinct(), deletions, kind
    )
    timeline = Timeline.of(claims, "name_id")

    def validate_claims(rows: DataFrame, *releases: DataFrame) -> DataFrame:
        resolved = _resolve_claims_with_releases(rows, timeline, *releases)
        return assign_ids(resolved.filter("claims"), forum.last_id(table.name))

    def get_releases(validated: DataFrame) -> DataFrame:
        owners = accepted(validated).selectExpr(
            "id", "seq AS born_seq", "name_id", "last_claim"
        )
        first_deletions = _find_first_deletions(
            owners, deletions, "name_id", "last_claim"
        )
        return first_deletions.filter("seq < last_claim").select("name_id", "seq")

    validated = validate_claims(claims)
    if not (initial_releases := materialize(get_releases(validated))).isEmpty():
        conflicts = _find_conflicting_claims(claims)

        def validate_conflicts(releases: DataFrame) -> DataFrame:
            return validate_claims(conflicts, releases).withColumn(
                "id", F.expr("id + unopposed_before")
            )

        validated = validate_claims(
            claims,
            get_releases(
                _iterate_to_fixed_point(
                    validate_conflicts, get_releases, initial_releases
                )
            ),
        )
    return validated, _with_deletion_seq(
        build_lifetimes(existing, validated), deletions
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the otherwise valid claims to names that are claimed more than once.

    ``unopposed_before`` counts the ids assigned to earlier non-conflicting claims.
    """
    valid_claims = accepted(claims).select(
        "seq", "name_id", "last_claim", "claims", "reason"
    )
    conflicts = with_position(valid_claims, [F.asc("seq")], "among_all").filter(
        "name_id < last_claim"
    )
    numbered = with_position(conflicts, [F.asc("seq")], "among_contested")
    return numbered.selectExpr(
        *valid_claims.columns, "among_all - among_contested AS unopposed_before"
    )


def _build_name_claims(
    existing: DataFrame, rows: DataFrame, deletions: DataFrame, kind: str
) -> DataFrame:
    """Add a ``name_id`` shared by matching names, and that name's ``last_claim``, to submissions.

    Submissions that arrive while an existing row still owns their name are rejected as duplicates.
    """
    table = TABLES_BY_KIND[kind]
    key = name_key(F.col(table.unique_name)).alias("_key")
    owners = build_lifetimes(existing, None, table.unique_name)
    existing_names = owners.join(
        _find_first_deletions(owners, deletions), "id", "left"
    ).select(key, F.expr("least(died_seq, seq) AS held_until"))
    names = (
        union_all([rows.select(key, "seq"), existing_names])
        .groupBy("_key")
        .agg(
            F.min("seq").alias("name_id"),
            F.max("seq").alias("last_claim"),
            F.max("held_until").alias("held_until"),
        )
        .filter("name_id IS NOT NULL")
    )
    claims = (
        validate_values(rows, table)
        .select("*", key)
        .join(materialize(names), "_key", "left")
    )
    claims = apply_rejection_rules(claims, duplicate=F.expr("seq < held_until")).drop(
        "_key", "held_until"
    )
    return materialize(claims.withColumn("claims", F.lit(True)))


def _validate_sessions(
    forum: Forum, session_log: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate logins and logouts. Deleting a user also ends that user's active sessions.

    The fixed-point iteration processes only tokens that are reused after a user who claimed them
    was deleted. All other events are validated once, at the end.
    """
    events = materialize(
        build_unresolved_history(forum.sessions, get_session_events(session_log), users)
    )
    timeline = Timeline.of(events, "token")
    reused_token_events = materialize(_find_reused_token_events(accepted(events)))

    def validate_reused_tokens(*releases: DataFrame) -> DataFrame:
        return materialize(
            _resolve_claims_with_releases(reused_token_events, timeline, *releases)
        )

    def get_releases(history: DataFrame) -> DataFrame:
        intervals = timeline.following(accepted(history), {"closed_seq": F.col("seq")})
        is_open_at_deletion = F.expr("closed_seq IS NULL OR user_until <= closed_seq")
        revoked = intervals.filter(
            F.col("claims") & (F.col("user_until") < MAX_SEQ) & is_open_at_deletion
        )
        return revoked.selectExpr("token", "user_until AS seq")

    releases = (
        []
        if reused_token_events.isEmpty()
        else [
            get_releases(_iterate_to_fixed_point(validate_reused_tokens, get_releases))
        ]
    )
    log_events = materialize(
        _resolve_claims_with_releases(events, timeline, *releases).filter(
            "kind IS NOT NULL"
        )
    )
    return assign_session_ids(log_events, forum.last_id(SESSIONS.name))


def _find_reused_token_events(events: DataFrame) -> DataFrame:
    """Return all events for tokens used at or after the deletion of a user who claimed them."""
    is_reused = F.expr("max(seq) >= min(user_until) FILTER (WHERE claims) AS outlives")
    reused_tokens = events.groupBy("token").agg(is_reused).filter("outlives")
    return events.join(prepare_for_skew_join(reused_tokens), "token", "left_semi")


def _validate_deletions(deletions: DataFrame, deleted: DataFrame) -> DataFrame:
    applied = deleted.selectExpr("died_seq AS seq", "true AS _done").distinct()
    validated = apply_rejection_rules(
        deletions.distinct().join(applied, "seq", "left"),
        unknown_kind=~F.col("kind").isin(*DELETABLE_KINDS),
        unknown_id=F.expr("_done IS NULL"),
    )
    return validated.drop("_done")
