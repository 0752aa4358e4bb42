"""Jobs that insert the rows submitted by other clients."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.defaults import resolve_as_of
from threadmill.jobs.journal import SUBMISSIONS, job
from threadmill.operators.inserts import (
    validate_submissions,
    select_accepted_rows,
    filter_by_kind,
    with_timestamps,
)
from threadmill.schema import TABLES_BY_KIND
from threadmill.sources.changes import Change, append
from threadmill.sources.dataset import Dataset

_RESULT_COLUMNS = ("outcome", "id", "created_at", "updated_at")


def build_insert_changes(
    validated: DataFrame, kinds: Collection[str], as_of: datetime | None
) -> list[Change]:
    """Build inserts for the accepted submissions and journal entries for all submissions.

    If ``ts`` is null, the timestamps default to ``as_of``, or to the current time if that is unset.
    """
    timestamped = with_timestamps(validated, resolve_as_of(as_of))
    inserts = [
        append(
            TABLES_BY_KIND[kind].name,
            select_accepted_rows(
                filter_by_kind(timestamped, kind), TABLES_BY_KIND[kind]
            ),
        )
        for kind in kinds
    ]
    return [*inserts, *SUBMISSIONS.record(timestamped)]


def stage_submissions(
    forum: Dataset,
    submissions: DataFrame,
    kinds: Collection[str],
    as_of: datetime | None,
) -> Dataset:
    """Validate and stage the submissions of ``kinds`` that ``forum`` has not processed yet."""
    new_submissions = SUBMISSIONS.unseen(
        forum, submissions.filter(F.col("kind").isin(*kinds))
    )
    return forum.stage(
        build_insert_changes(
            validate_submissions(forum, new_submissions, kinds), kinds, as_of
        )
    )


def _insert_submissions(
    spark: SparkSession,
    source: str,
    target: str | None,
    as_of: datetime | None,
    *kinds: str,
) -> DataFrame:
    with job(spark, source, target) as (logs, forum):
        forum = stage_submissions(
            forum, logs.table("submissions"), kinds, as_of
        ).commit()
    return SUBMISSIONS.outcomes(forum).filter(F.col("kind").isin(*kinds))


def insert_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert the submitted users, rejecting missing, overlong and duplicate usernames."""
    return _insert_submissions(spark, source, target, as_of, "user").select(
        "seq", "username", *_RESULT_COLUMNS
    )


def insert_communities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert the submitted communities, rejecting duplicate names. The description is optional."""
    outcomes = _insert_submissions(spark, source, target, as_of, "community")
    return outcomes.select("seq", "name", "description", *_RESULT_COLUMNS)


def insert_posts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert the submitted posts. The community must exist, as must the author if specified."""
    outcomes = _insert_submissions(spark, source, target, as_of, "post")
    return outcomes.select(
        "seq", "user_id", "community_id", "title", "url", *_RESULT_COLUMNS
    )


def insert_comments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert the submitted comments. The author and post must exist if specified."""
    outcomes = _insert_submissions(spark, source, target, as_of, "comment")
    return outcomes.select("seq", "user_id", "post_id", "text", *_RESULT_COLUMNS)


def apply_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert submissions of all kinds in arrival order, so later rows can reference earlier ones."""
    outcomes = _insert_submissions(spark, source, target, as_of, *TABLES_BY_KIND)
    return outcomes.selectExpr("seq", "kind", "outcome", "id AS new_id")
