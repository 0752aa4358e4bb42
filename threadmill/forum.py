"""Container for passing the forum's tables to operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_id(df: DataFrame) -> int | None:
    """Return the maximum ``id`` in ``df``, or None if it is empty."""
    return df.agg(F.max("id")).first()[0]


class Forum:
    """DataFrames keyed by table name, with the highest id ever assigned in each table."""

    def __init__(
        self, tables: Mapping[str, DataFrame], last_ids: Mapping[str, int] | None = None
    ) -> None:
        self._frames = dict(tables)
        self._last_ids = dict(last_ids or {})

    def table(self, name: str) -> DataFrame:
        return self._frames[name]

    def is_current(self, name: str, inputs: Iterable[str]) -> bool:
        """Return whether a derived table is known to be up to date with its ``inputs``.

        Always False here, because freshness is not tracked for plain DataFrames.
        """
        return False

    def last_id(self, name: str) -> int:
        """Return the last assigned id, falling back to the table's maximum id, or 0 if empty."""
        if name not in self._last_ids:
            self._last_ids[name] = get_max_id(self.table(name)) or 0
        return self._last_ids[name]

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def communities(self) -> DataFrame:
        return self.table("communities")

    @property
    def sessions(self) -> DataFrame:
        return self.table("sessions")

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @property
    def votes(self) -> DataFrame:
        return self.table("votes")

    @property
    def comments(self) -> DataFrame:
        return self.table("post_comments")
