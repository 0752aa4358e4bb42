"""Table write operations: append, upsert, delete, replace and rewrite."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.frames import split_by_candidate_keys, prepare_for_skew_join
from threadmill.sources.ranges import RangePartitioning


@dataclasses.dataclass(frozen=True)
class Change:
    """A write that deletes existing rows matching ``rows`` on ``key``, if set, then adds ``rows``."""

    table: str
    rows: DataFrame
    key: tuple[str, ...] = ()
    adds: bool = True
    replaces: bool = False
    alters_rows: bool = True
    partition_by: tuple[str, ...] = ()
    ids_given: DataFrame | None = None
    ranges: RangePartitioning | None = None
    holds_sifted: bool = False

    def kept_in(self, partitioning: RangePartitioning) -> Change:
        """Return a copy of this change that also range-partitions the table if it is not yet."""
        return dataclasses.replace(self, ranges=partitioning)


def append(table: str, rows: DataFrame, ids_given: DataFrame | None = None) -> Change:
    """Append ``rows`` to the table, creating it if it does not exist.

    Pass every allocated ``id`` in ``ids_given`` if some of them do not appear in ``rows``.
    """
    return Change(table, rows, ids_given=rows if ids_given is None else ids_given)


def upsert(table: str, rows: DataFrame, key: Sequence[str]) -> Change:
    """Insert ``rows``, replacing existing rows with the same ``key``."""
    return Change(table, rows, key=tuple(key))


def upsert_prefiltered(table: str, rows: DataFrame, key: Sequence[str]) -> Change:
    """Upsert ``rows`` that include every candidate ``split_by_candidate_keys`` finds for their keys.

    Including unchanged candidates avoids a second table scan for the filter's false positives.
    ``rows`` must be derived from the table state immediately before this change.
    """
    return Change(table, rows, key=tuple(key), holds_sifted=True)


def delete(table: str, keys: DataFrame) -> Change:
    """Delete existing rows that match a row of ``keys`` on all of its columns."""
    return Change(table, keys, key=tuple(keys.columns), adds=False)


def replace(table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> Change:
    """Overwrite the table with ``rows``."""
    return Change(
        table, rows, replaces=True, partition_by=tuple(partition_by), ids_given=rows
    )


def rewrite(table: str, rows: DataFrame) -> Change:
    """Rewrite the table's existing ``rows`` without invalidating derived tables."""
    return Change(table, rows, replaces=True, alters_rows=False)


def assign_steps(changes: Sequence[Change], first_step: int = 1) -> list[Change]:
    """Add each change's sequence number to its rows as the ``_step`` column."""
    return [
        dataclasses.replace(change, rows=change.rows.withColumn("_step", F.lit(step)))
        for step, change in enumerate(changes, first_step)
    ]


def apply_changes(base_df: DataFrame, changes: Sequence[Change]) -> DataFrame:
    """Apply ``changes``, already numbered by ``assign_steps``, to ``base_df``.

    A row is dropped if its key appears in a later step. Any number of changes of the same kind
    can therefore share one DataFrame and one anti-join.
    """
    if not changes:
        return base_df
    rows = base_df.withColumn("_step", F.lit(0))
    for change in changes:
        if change.adds:
            rows = rows.unionByName(change.rows)
    for change in changes:
        if change.key:
            rows = drop_superseded_rows(rows, change)
    return rows.drop("_step")


def apply_changes_prefiltered(
    base_df: DataFrame, changes: Sequence[Change]
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``apply_changes`` as two DataFrames, without shuffling the second.

    The second contains nearly all existing rows whose keys appear in no change.
    """
    candidates_df = base_df.limit(0)
    for change in changes:
        if change.key:
            matched_df, base_df = split_by_candidate_keys(
                base_df, change.key, change.rows
            )
            if not change.holds_sifted:
                candidates_df = candidates_df.unionByName(matched_df)
    return apply_changes(candidates_df, changes), base_df


def drop_superseded_rows(rows: DataFrame, change: Change) -> DataFrame:
    """Drop rows whose key appears in a later step of ``change``."""
    tombstones_df = change.rows.selectExpr(
        *(f"{column} AS _{column}" for column in change.key), "_step AS _removed_in"
    )
    conditions = [
        *(f"{column} = _{column}" for column in change.key),
        "_step < _removed_in",
    ]
    return prepare_for_skew_join(
        rows.join(tombstones_df, F.expr(" AND ".join(conditions)), "left_anti")
    )
