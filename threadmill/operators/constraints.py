"""Batch validation of rows against the forum's constraints.

One invalid row must not fail a batch, so checks flag rows instead of raising. A *validated* row
has a ``reason`` column: null if the row is valid, otherwise the first rule it violated.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.frames import with_pushdown_barrier, split_by_candidate_keys, union_all
from threadmill.operators.ranking import with_position
from threadmill.operators.timeline import MAX_SEQ, MIN_SEQ, Timeline
from threadmill.schema import Table


def apply_rejection_rules(rows: DataFrame, **rules: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching rule, unless the row already has one."""
    existing_reason = [F.col("reason")] if "reason" in rows.columns else []
    violations = [F.when(condition, reason) for reason, condition in rules.items()]
    return rows.withColumn("reason", F.coalesce(*existing_reason, *violations))


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def with_outcome(validated_df: DataFrame, success: str = "accepted") -> DataFrame:
    """Add ``outcome``: the rejection reason, or ``success`` for accepted rows."""
    return validated_df.withColumn("outcome", F.coalesce("reason", F.lit(success)))


def exceeds_limits(table: Table) -> Column:
    """Return whether any of the table's text columns exceeds its length limit."""
    return reduce(
        operator.or_, (F.length(name) > limit for name, limit in table.limits.items())
    )


def build_lifetimes(
    existing_df: DataFrame, inserted_df: DataFrame | None = None, *columns: str
) -> DataFrame:
    """Return each id's validity interval, from ``born_seq`` to ``died_seq`` (both exclusive).

    Existing rows are valid from the start, and accepted rows of ``inserted_df`` from their ``seq``.
    """
    rows = existing_df.select("id", *columns, F.lit(MIN_SEQ).alias("born_seq"))
    if inserted_df is not None:
        rows = rows.unionByName(
            accepted(inserted_df).selectExpr("id", *columns, "seq AS born_seq")
        )
    return rows.withColumn("died_seq", F.lit(MAX_SEQ))


def validate_foreign_keys(
    rows: DataFrame, parents: Mapping[str, DataFrame], reason: str = "unknown_parent"
) -> DataFrame:
    """Reject rows with a non-null foreign key that matches no ``id`` of its table in ``parents``.

    A parent from ``build_lifetimes`` must also exist at the row's ``seq``.
    """
    for column, parent_df in parents.items():
        lifetime_cols = [
            name for name in ("born_seq", "died_seq") if name in parent_df.columns
        ]
        parent_keys = parent_df.select(F.col("id").alias("_parent"), *lifetime_cols)
        missing_sql = "_parent IS NULL" + (
            " OR seq <= born_seq OR seq >= died_seq" if lifetime_cols else ""
        )
        # Null foreign keys pass regardless of what they match, so salt them to avoid skew.
        salt = F.xxhash64("seq" if "seq" in rows.columns else "id")
        join_key = F.coalesce(column, salt.cast(rows.schema[column].dataType))
        joined_df = rows.join(parent_keys, join_key == F.col("_parent"), "left")
        is_orphan = F.expr(f"{column} IS NOT NULL AND ({missing_sql})")
        rows = apply_rejection_rules(joined_df, **{reason: is_orphan}).drop(
            "_parent", *lifetime_cols
        )
    return rows


def validate_foreign_keys_prefiltered(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``validate_foreign_keys`` on rows that are cheaper to rescan than to shuffle per parent.

    Only distinct foreign keys are joined to the full parent table. Rows that may reference a
    suspect id go through the exact check, and the rest are not shuffled.
    """
    validated_df = rows
    for column, parent_df in parents.items():
        suspect_ids = _find_suspect_ids(rows, column, parent_df)
        suspect_df, valid_df = split_by_candidate_keys(
            validated_df, [column], suspect_ids
        )
        # Cast to the same type so that the filter has the same false positives on both sides.
        cast_parent_df = parent_df.withColumn(
            column, F.col("id").try_cast(rows.schema[column].dataType)
        )
        candidates, _ = split_by_candidate_keys(cast_parent_df, [column], suspect_ids)
        validated_df = union_all(
            [validate_foreign_keys(suspect_df, {column: candidates}), valid_df]
        )
    return validated_df


def _find_suspect_ids(rows: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the ``column`` values whose parent row is missing, duplicated or not always valid."""
    is_valid = F.count("*") == 1
    if "born_seq" in parent_df.columns:
        is_valid &= (F.max("born_seq") == MIN_SEQ) & (F.min("died_seq") == MAX_SEQ)
    valid_ids = (
        parent_df.groupBy(F.col("id").alias(column))
        .agg(is_valid.alias("_sure"))
        .filter("_sure")
    )
    return rows.select(column).dropna().distinct().join(valid_ids, column, "left_anti")


def reject_duplicate_keys(
    validated_df: DataFrame,
    key: Column,
    existing_df: DataFrame | None = None,
    order_col: str = "seq",
) -> DataFrame:
    """Reject as ``duplicate`` each row whose ``key`` is in ``existing_df`` or an earlier row.

    Rows that are already rejected do not reserve a key. The first row per key is found by
    aggregation and joined back on ``order_col``, which is unique, so hot keys cause no skew.
    """
    validated_df = with_pushdown_barrier(validated_df)
    first_per_key = (
        accepted(validated_df)
        .groupBy(key.alias("_key"))
        .agg(F.min(order_col).alias(order_col))
    )
    if existing_df is not None:
        first_per_key = first_per_key.join(
            existing_df.select(key.alias("_key")), "_key", "left_anti"
        )
    flagged_df = validated_df.join(
        first_per_key.selectExpr(order_col, "true AS _first"), order_col, "left"
    )
    return apply_rejection_rules(flagged_df, duplicate=F.col("_first").isNull()).drop(
        "_first"
    )


def settle_claims(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Validate events that claim a key (``claims`` is true) or release it, in arrival order.

    After any valid claim the key is held, and after any release it is free, even if the event
    was a no-op. The outcome therefore depends only on the previous event: claiming a held key is
    a ``duplicate`` and releasing a free one is ``not_live``. On equal seq, releases sort first.
    """
    state = {"_held": F.expr("IF(reason IS NULL, claims, NULL)")}
    return apply_rejection_rules(
        timeline.previous(events, state, tie="claims"),
        duplicate=F.expr("claims AND _held"),
        not_live=F.expr("NOT claims AND _held IS NOT TRUE"),
    ).drop("_held")


def assign_ids(
    validated_df: DataFrame, last_id: int, inserts: Column | None = None
) -> DataFrame:
    """Assign ids after ``last_id`` to accepted rows in ``seq`` order. The result is materialized.

    If only some accepted rows need an ``id``, ``inserts`` is the predicate that selects them.
    """
    needs_id = F.col("reason").isNull()
    if inserts is not None:
        needs_id &= inserts
    numbered_df = with_position(validated_df, [needs_id.desc(), F.asc("seq")], "id")
    return numbered_df.withColumn("id", F.when(needs_id, F.col("id") + last_id))
