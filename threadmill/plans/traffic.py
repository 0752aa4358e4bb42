"""Site traffic analytics based on the request log."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.frames import (
    with_pushdown_barrier,
    filter_by_foreign_key,
    prepare_for_skew_join,
)
from threadmill.functions.times import hour_start, time_bucket
from threadmill.functions.web import route
from threadmill.operators.requests import (
    CREATE_COMMENT,
    VOTE,
    decode,
    is_route,
    get_post_page_views,
    with_form_values,
    with_token,
)
from threadmill.session import get_shuffle_partitions
from threadmill.sources.dataset import Dataset

_REACTIONS = {"voted": VOTE, "commented": CREATE_COMMENT}


def route_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Count requests and session tokens per hour, method and route."""
    requests = with_token(Dataset.open(spark, source).table("request_log")).select(
        "seq",
        hour_start(F.col("ts")).alias("hour_start"),
        "method",
        route(F.col("path")).alias("route"),
        "token",
    )
    hourly_groups = requests.distinct().groupBy("hour_start", "method", "route")
    return hourly_groups.agg(
        F.count("*").alias("request_count"),
        F.count("token").alias("token_requests"),
        F.count_distinct("token").alias("distinct_tokens"),
    )


def browsing_visits(
    spark: SparkSession, source: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each token's requests into visits, splitting on gaps longer than ``gap_minutes``.

    A token's requests within one ``gap_minutes`` bucket always belong to the same visit, so they
    are pre-aggregated. The window then processes one row per bucket, even for high-volume tokens.
    """
    requests = with_token(Dataset.open(spark, source).table("request_log")).drop("body")
    buckets = (
        with_pushdown_barrier(requests)
        .filter("token IS NOT NULL")
        .distinct()
        .groupBy("token", time_bucket(F.col("ts"), 60 * gap_minutes).alias("period"))
        .agg(
            F.expr("min(struct(ts, seq, path)) AS entry"),
            F.expr("max(struct(ts, seq, path)) AS exit"),
            F.count("*").alias("request_count"),
            F.expr("count_if(method = 'POST') AS write_count"),
        )
    )
    token_window = Window.partitionBy("token").orderBy("period")
    idle_time = F.col("entry.ts") - F.lag("exit.ts").over(token_window)
    starts_visit = F.when(
        idle_time <= F.lit(timedelta(minutes=gap_minutes)), 0
    ).otherwise(1)
    return (
        buckets.withColumn("starts_visit", starts_visit)
        .withColumn(
            "visit_number", F.sum("starts_visit").over(token_window).cast("int")
        )
        .groupBy("token", "visit_number")
        .agg(
            F.min("entry.ts").alias("started_at"),
            F.max("exit.ts").alias("ended_at"),
            F.sum("request_count").alias("request_count"),
            F.sum("write_count").alias("write_count"),
            F.min_by("entry.path", "period").alias("entry_path"),
            F.max_by("exit.path", "period").alias("exit_path"),
        )
    )


def post_view_conversion(
    spark: SparkSession, source: str, within_minutes: int = 30
) -> DataFrame:
    """Compute each post's conversion rate from a view to a vote or comment by the same token.

    Events are grouped into time buckets of ``within_minutes``. A view converts if and only if the
    last reaction in its bucket comes after it, or the first in the next bucket is within
    ``within_minutes``. Each view thus joins to at most one row, not to all its token's reactions.
    """
    forum = Dataset.open(spark, source)
    request_log = forum.table("request_log")
    bucket = time_bucket(F.col("ts"), 60 * within_minutes).alias("period")
    join_keys = ["token", "post_id", "period"]

    reaction_requests = with_form_values(
        decode(request_log.filter(is_route(*_REACTIONS.values())))
    )
    reactions = with_pushdown_barrier(
        reaction_requests.select("token", "post_id", "path", "ts", bucket)
    ).selectExpr(
        "token",
        "post_id",
        "path",
        "ts",
        "posexplode(array(period, period - 1)) AS (ahead, period)",
    )
    agg_exprs = [
        F.expr(
            f"{agg_func}(ts) FILTER (WHERE path = '{path}' AND ahead = {offset}) AS {name}_{suffix}"
        )
        for name, (_, path) in _REACTIONS.items()
        for offset, (agg_func, suffix) in enumerate((("max", "last"), ("min", "next")))
    ]
    reaction_times = prepare_for_skew_join(reactions.groupBy(join_keys).agg(*agg_exprs))

    views = with_token(get_post_page_views(request_log)).select(
        "seq", "ts", "token", "post_id", bucket
    )
    deadline = f"ts + INTERVAL {within_minutes} MINUTES"
    conversion_flags = {
        name: F.expr(f"{name}_last > ts OR {name}_next <= {deadline}")
        for name in _REACTIONS
    }
    joined = (
        with_pushdown_barrier(views)
        .filter("token IS NOT NULL")
        .distinct()
        .join(reaction_times, join_keys, "left")
    )
    per_post = (
        joined.withColumns(conversion_flags)
        .groupBy("post_id")
        .agg(
            F.count("*").alias("view_count"),
            F.count_if("voted").alias("voted_views"),
            F.count_if("commented").alias("commented_views"),
            F.expr("count_if(voted OR commented) / count(*) AS conversion"),
        )
    )
    return filter_by_foreign_key(per_post, "post_id", forum.posts)


def approx_busiest_pages(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find paths that receive at least ``share`` of all GET requests, as candidates for caching.

    A frequent-items sketch is built per slice of the log, and only each slice's top paths are
    shuffled and summed. These sketch sizes keep the error below ``share / 4``, so a threshold of
    ``0.75 * share`` includes every path that reaches ``share`` and none below ``share / 2``.
    """
    requests = Dataset.open(spark, source).table("request_log").filter("method = 'GET'")
    total_requests = requests.count()
    top_k_expr = f"approx_top_k(path, {math.ceil(10 / share)}, {math.ceil(20 / share)}) AS leaders"
    return (
        requests.withColumn(
            "slice", F.spark_partition_id() % get_shuffle_partitions(spark)
        )
        .groupBy("slice")
        .agg(F.expr(top_k_expr))
        .selectExpr("inline(leaders) AS (path, requests)")
        .groupBy("path")
        .agg(F.sum("requests").alias("approx_requests"))
        .filter(F.col("approx_requests") >= 0.75 * share * total_requests)
        .withColumn("total_requests", F.lit(total_requests).cast("long"))
    )
