"""Range partitioning with one folder per key range, so that each batch affects few folders."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import timestamp_literal, seconds_between
from threadmill.schema import TIME

RANGE_COLUMN = "key_range"

# A table's initial partition count is capped at _FREE_RANGES plus one per _ROWS_PER_RANGE rows.
_FREE_RANGES, _ROWS_PER_RANGE = 64, 100_000


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning of a non-null ``column`` into ranges of ``2 ** bits`` IDs or seconds."""

    column: str
    bits: int

    def number(self, rows: DataFrame) -> Column:
        """Return an expression for each row's range partition ID."""
        value = F.col(self.column)
        if rows.schema[self.column].dataType == TIME:
            value = seconds_between(timestamp_literal(datetime.min), value)
        return F.shiftright(value, self.bits)

    def touched_by(self, rows: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in rows.select(self.number(rows)).distinct().collect()
        }

    def widened_for(self, rows: DataFrame) -> RangePartitioning:
        """Return this partitioning, widened if sparse values would produce tiny partitions."""
        wider_candidates = [
            replace(self, bits=bits) for bits in range(self.bits + 4, 64, 4)
        ]
        return _choose_partitioning([self], rows) or _choose_partitioning(
            wider_candidates, rows
        )


def _choose_partitioning(
    candidates: list[RangePartitioning], rows: DataFrame
) -> RangePartitioning | None:
    count_exprs = (
        F.approx_count_distinct(candidate.number(rows), 0.2) for candidate in candidates
    )
    row_count, *partition_counts = rows.agg(F.count("*"), *count_exprs).first()
    limit = _FREE_RANGES + row_count // _ROWS_PER_RANGE
    return next(
        (
            candidate
            for candidate, count in zip(candidates, partition_counts)
            if count <= limit
        ),
        None,
    )


def parse_range_partition(folder: str) -> int:
    return int(folder.rpartition(f"/{RANGE_COLUMN}=")[2])


POST_PARTITIONING = RangePartitioning("post_id", 18)
