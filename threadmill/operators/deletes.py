"""Cascading deletes of users, communities and posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import (
    filter_by_foreign_key,
    filter_by_batch_keys,
    prepare_for_skew_join,
    union_all,
)
from threadmill.operators.constraints import (
    validate_foreign_keys,
    apply_rejection_rules,
)
from threadmill.operators.inserts import filter_by_kind
from threadmill.schema import (
    COMMENTS,
    COMMUNITIES,
    TABLES_BY_KIND,
    POSTS,
    SESSIONS,
    USERS,
    VOTES,
)
from threadmill.sources.changes import Change, delete, upsert
from threadmill.sources.scratch import materialize

DELETABLE_KINDS = ("user", "community", "post")


def get_deletion_requests(deletions: DataFrame, kind: str) -> DataFrame:
    """Return the ``seq`` and ``id`` of each request to delete a user, a community or a post."""
    requests = filter_by_kind(deletions, kind).selectExpr("seq", f"{kind}_id AS id")
    return requests.filter("id IS NOT NULL")


def get_requested_ids(deletions: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ids targeted by deletion requests of the given kind."""
    return prepare_for_skew_join(
        get_deletion_requests(deletions, kind).select("id").distinct()
    )


def validate_deletions(
    forum: Forum, deletions: DataFrame, kinds: Iterable[str]
) -> DataFrame:
    """Materialize the distinct requests of ``kinds``, marking missing targets as ``unknown_id``."""

    def validate_kind(kind: str) -> DataFrame:
        id_col = f"{kind}_id"
        requests = apply_rejection_rules(
            filter_by_kind(deletions, kind).distinct(),
            unknown_id=F.col(id_col).isNull(),
        )
        existing_df = filter_by_batch_keys(
            forum.table(TABLES_BY_KIND[kind].name), "id", deletions, id_col
        )
        return validate_foreign_keys(requests, {id_col: existing_df}, "unknown_id")

    return materialize(union_all(map(validate_kind, kinds)))


def find_posts_to_delete(forum: Forum, requests: DataFrame) -> DataFrame:
    """Return the post ids that accepted ``requests`` delete by id (``direct``) or by community."""
    direct_posts = get_deletion_requests(requests, "post").selectExpr(
        "id", "true AS direct"
    )
    cascaded_posts = filter_by_foreign_key(
        forum.posts, "community_id", get_requested_ids(requests, "community")
    )
    combined_df = direct_posts.unionByName(
        cascaded_posts.selectExpr("id", "false AS direct")
    )
    return materialize(
        combined_df.groupBy("id").agg(F.bool_or("direct").alias("direct"))
    )


def build_content_deletion_changes(
    communities: DataFrame, posts: DataFrame
) -> list[Change]:
    """Build changes that delete these communities and posts, and the posts' votes and comments."""
    return [
        delete(COMMUNITIES.name, communities.select("id")),
        delete(POSTS.name, posts.select("id")),
        delete(VOTES.name, _alias_id(posts, "post_id")),
        delete(COMMENTS.name, _alias_id(posts, "post_id")),
    ]


def build_account_deletion_changes(forum: Forum, users: DataFrame) -> list[Change]:
    """Build changes that delete these users, their sessions and votes, and null their authorship.

    This upserts posts and comments, so within a commit it must precede
    ``build_content_deletion_changes``.
    """
    changes = [
        delete(USERS.name, users.select("id")),
        delete(SESSIONS.name, _alias_id(users, "user_id")),
        delete(VOTES.name, _alias_id(users, "user_id")),
    ]
    for table in (POSTS, COMMENTS):
        authored_df = filter_by_foreign_key(forum.table(table.name), "user_id", users)
        anonymized_df = authored_df.withColumn("user_id", F.lit(None).cast("long"))
        changes.append(
            upsert(table.name, anonymized_df.select(table.columns), table.key)
        )
    return changes


def build_deletion_changes(forum: Forum, requests: DataFrame) -> list[Change]:
    """Build the changes for accepted ``requests`` of all kinds. Request order does not matter."""
    return [
        *build_account_deletion_changes(forum, get_requested_ids(requests, "user")),
        *build_content_deletion_changes(
            get_requested_ids(requests, "community"),
            find_posts_to_delete(forum, requests),
        ),
    ]


def _alias_id(ids: DataFrame, foreign_key: str) -> DataFrame:
    return ids.selectExpr(f"id AS {foreign_key}")
