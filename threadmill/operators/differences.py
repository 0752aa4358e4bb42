"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.schema import Table


def diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each changed row's key, its ``change`` type and its ``old`` and ``new`` values.

    A row is ``inserted``, ``deleted`` or ``updated``, and updated rows list their
    ``changed_columns`` by name. Values are compared with exact, null-safe equality.
    """
    value_cols = sorted(set(table.columns) - set(table.key))
    before_df, after_df = (
        df.select(*table.key, F.struct(*value_cols).alias(side))
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    changed_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_cols
    )
    joined_df = before_df.join(after_df, list(table.key), "full")
    return joined_df.filter("NOT old <=> new").selectExpr(
        *table.key,
        "nvl2(old, nvl2(new, 'updated', 'deleted'), 'inserted') AS change",
        f"IF(change = 'updated', array_compact(array({changed_sql})), array()) AS changed_columns",
        "old",
        "new",
    )


def apply_diff(table: Table, old_df: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Rebuild the newer version of a table by applying a ``diff_table`` result to ``old_df``."""
    upserts = diff_df.filter("new IS NOT NULL").select(*table.key, "new.*")
    return old_df.join(diff_df, list(table.key), "left_anti").unionByName(upserts)
