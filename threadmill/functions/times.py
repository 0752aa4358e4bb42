"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts results
around DST transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def whole_seconds(time: Column) -> Column:
    """Truncate ``time`` to whole seconds."""
    origin = timestamp_literal(datetime.min)
    return F.timestamp_add("SECOND", seconds_between(origin, time), origin)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(time: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window that contains ``time``."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), time) / window_seconds
    )


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")
