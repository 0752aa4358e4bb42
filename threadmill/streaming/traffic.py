"""Streaming aggregation of hourly request counts per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import hour_start
from threadmill.functions.web import route
from threadmill.jobs.journal import deduplicate_new_rows
from threadmill.operators.requests import with_token
from threadmill.sources.changes import append, upsert
from threadmill.sources.dataset import Dataset
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream

ROUTE_LOAD = "route_load"
_COUNTED_TABLE = "route_load_counted"
_HOUR_ROUTE_KEY = ["hour_start", "method", "route"]


def stream_route_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
) -> DataFrame:
    """Maintain hourly request counts per route, counting each request once even if it is late."""
    stream = LogStream(spark, source, target, arrivals, "route_load", ["request_log"])
    return stream.run(_stage_counts).table(ROUTE_LOAD)


def _stage_counts(forum: Dataset, request_log: DataFrame) -> Dataset:
    requests = with_token(request_log).select(
        "seq",
        hour_start(F.col("ts")).alias("hour_start"),
        "method",
        route(F.col("path")).alias("route"),
        F.expr("1L AS request_count"),
        F.expr("bigint(token IS NOT NULL) AS token_requests"),
    )
    new_requests = deduplicate_new_rows(forum, requests, _COUNTED_TABLE)
    counts = new_requests.drop("seq")
    if forum.has(ROUTE_LOAD):
        keys = counts.select(_HOUR_ROUTE_KEY).distinct()
        counts = counts.unionByName(
            forum.table(ROUTE_LOAD).join(keys, _HOUR_ROUTE_KEY, "semi")
        )
    totals = counts.groupBy(_HOUR_ROUTE_KEY).agg(
        F.sum("request_count").alias("request_count"),
        F.sum("token_requests").alias("token_requests"),
    )
    processed_seqs_append = append(_COUNTED_TABLE, new_requests.select("seq"))
    return forum.stage(
        [upsert(ROUTE_LOAD, totals, _HOUR_ROUTE_KEY), processed_seqs_append]
    )
