"""User and community lookups by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.frames import with_pushdown_barrier, prepare_for_skew_join
from threadmill.functions.values import name_key


def with_name_owner(
    df: DataFrame, name_col: str, owners: DataFrame, owner_name_col: str
) -> DataFrame:
    """Add ``holder``: the ``owners`` row whose name matches ``name_col``, as a struct.

    Matching against ``owner_name_col`` ignores case, accents and trailing spaces, and ties are
    broken by lowest ``id``. Unmatched rows get null.
    """
    df = _with_normalized_key(df, name_col)
    candidates = owners.select(F.struct(*owners.columns).alias("holder"))
    candidates = _with_normalized_key(candidates, f"holder.{owner_name_col}")
    matched_df = candidates.join(df.select("_name").distinct(), "_name", "left_semi")
    owner_per_name = matched_df.groupBy("_name").agg(
        F.min_by("holder", "holder.id").alias("holder")
    )
    return df.join(prepare_for_skew_join(owner_per_name), "_name", "left").drop("_name")


def _with_normalized_key(df: DataFrame, name_col: str) -> DataFrame:
    """Precompute the normalized join key so it is not re-evaluated in every sort comparison."""
    return with_pushdown_barrier(df.withColumn("_name", name_key(F.col(name_col))))
