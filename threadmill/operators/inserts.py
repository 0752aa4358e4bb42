"""Bulk inserts of users, communities, posts and comments."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import filter_by_batch_keys, union_all
from threadmill.functions.times import timestamp_literal, whole_seconds
from threadmill.functions.values import name_key
from threadmill.operators.constraints import (
    accepted,
    assign_ids,
    reject_duplicate_keys,
    validate_foreign_keys,
    exceeds_limits,
    build_lifetimes,
    apply_rejection_rules,
)
from threadmill.schema import (
    TABLES_BY_KIND,
    POSTS,
    TABLES,
    Table,
    iter_dependency_levels,
)
from threadmill.session import map_concurrently


def validate_values(df: DataFrame, table: Table) -> DataFrame:
    """Apply the row-level validation rules for ``table``."""
    if table.unique_name:
        df = apply_rejection_rules(df, missing_value=F.col(table.unique_name).isNull())
    if table is POSTS:
        df = apply_rejection_rules(
            df, missing_community=F.expr("coalesce(community_id, 0) = 0")
        )
    return apply_rejection_rules(df, too_long=exceeds_limits(table))


def validate_inserts(
    forum: Forum,
    df: DataFrame,
    table: Table,
    parent_lifetimes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate rows for ``table``, each with a unique ``seq``, and assign ids to accepted ones.

    ``parent_lifetimes`` holds ``build_lifetimes`` output for parents that change during the batch.
    """
    parent_tables = {
        **{name: forum.table(name) for name in table.parents.values()},
        **(parent_lifetimes or {}),
    }
    parents_by_column = {
        column: filter_by_batch_keys(parent_tables[name], "id", df, column)
        for column, name in table.parents.items()
    }
    validated_df = validate_foreign_keys(validate_values(df, table), parents_by_column)
    if table.unique_name:
        unique_key = name_key(F.col(table.unique_name))
        validated_df = reject_duplicate_keys(
            validated_df, unique_key, forum.table(table.name)
        )
    return assign_ids(validated_df, forum.last_id(table.name))


def filter_by_kind(log_df: DataFrame, kind: str) -> DataFrame:
    return log_df.filter(F.col("kind") == kind)


def validate_submissions(
    forum: Forum, submissions: DataFrame, kinds: Collection[str] = tuple(TABLES_BY_KIND)
) -> DataFrame:
    """Deduplicate submissions of ``kinds`` and validate them as if inserted in arrival order.

    A table's results depend only on its parents', so tables are validated in dependency order,
    parents first. A foreign key is valid if the parent row arrived before the referencing row.
    """
    kind_by_table = {TABLES_BY_KIND[kind].name: kind for kind in kinds}
    validated_by_table: dict[str, DataFrame] = {}

    def validate_table(table_name: str) -> DataFrame:
        parent_lifetimes = {
            parent: build_lifetimes(forum.table(parent), inserted_df)
            for parent, inserted_df in validated_by_table.items()
        }
        df = filter_by_kind(submissions, kind_by_table[table_name]).distinct()
        return validate_inserts(forum, df, TABLES[table_name], parent_lifetimes)

    for level in iter_dependency_levels(kind_by_table):
        validated_by_table.update(
            zip(
                level, map_concurrently(submissions.sparkSession, validate_table, level)
            )
        )
    return union_all(validated_by_table.values())


def with_timestamps(
    validated_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Set both timestamps of accepted rows to ``ts`` (or ``as_of`` if null), in whole seconds."""
    event_time = (
        F.col("ts") if as_of is None else F.coalesce("ts", timestamp_literal(as_of))
    )
    timestamp = F.when(F.col("reason").isNull(), whole_seconds(event_time))
    return validated_df.withColumns({"created_at": timestamp, "updated_at": timestamp})


def select_accepted_rows(timestamped_df: DataFrame, table: Table) -> DataFrame:
    """Return the accepted rows, projected to the columns of ``table``."""
    return accepted(timestamped_df).select(table.columns)
