"""Jobs that apply deletion requests and record every affected row in an audit table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import filter_by_foreign_key, union_all
from threadmill.jobs.journal import DELETIONS, job
from threadmill.operators.constraints import accepted
from threadmill.operators.deletes import (
    DELETABLE_KINDS,
    build_account_deletion_changes,
    build_content_deletion_changes,
    build_deletion_changes,
    find_posts_to_delete,
    validate_deletions,
    get_requested_ids,
)
from threadmill.schema import (
    COMMENTS,
    COMMUNITIES,
    POSTS,
    SESSIONS,
    USERS,
    VOTES,
    Table,
)
from threadmill.sources.changes import append
from threadmill.sources.dataset import Dataset

_ON_USER_DELETION = {
    SESSIONS: "deleted",
    VOTES: "deleted",
    POSTS: "set_null",
    COMMENTS: "set_null",
}


def _entries(df: DataFrame, table: Table, **extra_columns: Column) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws(":", *table.key).alias("row_key"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _validate_new_deletions(
    forum: Dataset, deletions: DataFrame, *kinds: str
) -> DataFrame:
    """Validate the deletion requests of ``kinds`` that ``forum`` has not processed yet."""
    return validate_deletions(forum, DELETIONS.unseen(forum, deletions), kinds)


def stage_deletions(forum: Dataset, deletions: DataFrame) -> Dataset:
    """Stage unprocessed deletion requests of all kinds and record them in the journal."""
    validated = _validate_new_deletions(forum, deletions, *DELETABLE_KINDS)
    return forum.stage(
        [
            *build_deletion_changes(forum, accepted(validated)),
            *DELETIONS.record(validated),
        ]
    )


def delete_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cascade-delete communities and posts, and return an audit record per deleted row."""
    with job(spark, source, target) as (logs, forum):
        validated = _validate_new_deletions(
            forum, logs.table("deletions"), "community", "post"
        )
        communities = get_requested_ids(accepted(validated), "community")
        posts = find_posts_to_delete(forum, accepted(validated))
        direct = F.lit("direct")
        cascade = F.lit("cascade")
        audit_entries = [
            _entries(communities, COMMUNITIES, cause=direct),
            _entries(
                posts, POSTS, cause=F.when(F.col("direct"), direct).otherwise(cascade)
            ),
            _entries(
                filter_by_foreign_key(forum.votes, "post_id", posts),
                VOTES,
                cause=cascade,
            ),
            _entries(
                filter_by_foreign_key(forum.comments, "post_id", posts),
                COMMENTS,
                cause=cascade,
            ),
        ]
        audit_change = append("content_deletions", union_all(audit_entries))
        changes = [
            *build_content_deletion_changes(communities, posts),
            *DELETIONS.record(validated),
            audit_change,
        ]
        return forum.commit(changes).table(audit_change.table)


def delete_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete users with their sessions and votes, and null ``user_id`` on their posts and comments."""
    with job(spark, source, target) as (logs, forum):
        validated = _validate_new_deletions(forum, logs.table("deletions"), "user")
        users = get_requested_ids(accepted(validated), "user")
        audit_entries = [
            _entries(users, USERS, action=F.lit("deleted"), user_id=F.col("id"))
        ]
        for table, action in _ON_USER_DELETION.items():
            child_rows = filter_by_foreign_key(
                forum.table(table.name), "user_id", users
            )
            audit_entries.append(
                _entries(
                    child_rows, table, action=F.lit(action), user_id=F.col("user_id")
                )
            )
        audit_change = append("account_deletions", union_all(audit_entries))
        changes = [
            *build_account_deletion_changes(forum, users),
            *DELETIONS.record(validated),
            audit_change,
        ]
        return forum.commit(changes).table(audit_change.table)
