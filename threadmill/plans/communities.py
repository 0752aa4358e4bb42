"""Community activity and audience overlap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.frames import tiled_pairs, union_all
from threadmill.functions.times import month_start, seconds_between
from threadmill.operators.activity import ACTION_KINDS, get_actions, join_post_community
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

# Log2 of the sketch sizes. The standard error is about 1.1% for distinct user counts
# and at most 0.005 for audience overlap.
_USER_COUNT_BITS = 13
_AUDIENCE_BITS = 14

_QUANTILE_ACCURACY = 2000
_COMMUNITIES_PER_BLOCK = 32


def community_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count posts, comments, votes and exact active users by community and month with subtotals."""
    forum = Dataset.open(spark, source)
    count_columns = [f"{kind}_count" for kind in ACTION_KINDS]
    per_user = (
        join_post_community(get_actions(forum), forum)
        .groupBy(
            "community_id", month_start(F.col("created_at")).alias("month"), "user_id"
        )
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in ACTION_KINDS
            )
        )
    )
    # A cube over empty input returns no rows, so add a zero-count row to guarantee a site total.
    zero_row = spark.range(1).selectExpr(*(f"0L AS {name}" for name in count_columns))
    levels = F.lit(["community_month", "community", "month", "site"])
    cube = (
        union_all([per_user, zero_row])
        .cube("community_id", "month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("user_id").alias("active_users"),
        )
    )
    report = cube.filter(f"level = 'site' OR {' + '.join(count_columns)} > 0")
    return report.select(
        "level", "community_id", "month", *count_columns, "active_users"
    )


def approx_active_users(
    spark: SparkSession, source: str, trailing_days: int = 28
) -> DataFrame:
    """Estimate each community's distinct active users per day and over a trailing window.

    Builds one HyperLogLog sketch per community and day, then merges them for the trailing count.
    """
    forum = Dataset.open(spark, source)
    daily_sketches = (
        join_post_community(get_actions(forum).filter("user_id IS NOT NULL"), forum)
        .groupBy("community_id", F.col("created_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg("user_id", _USER_COUNT_BITS).alias("users"))
    )
    day_window = Window.partitionBy("community_id").orderBy(F.unix_date("day"))
    trailing_sketch = F.hll_union_agg("users").over(
        day_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches.select(
        "community_id",
        "day",
        F.hll_sketch_estimate("users").alias("daily_users"),
        F.hll_sketch_estimate(trailing_sketch).alias("trailing_users"),
    )


def approx_vote_delay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the delay from post creation to vote for each community."""
    forum = Dataset.open(spark, source)
    delay = seconds_between(F.col("posted_at"), F.col("created_at"))
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        join_post_community(forum.votes, forum)
        .filter("created_at >= posted_at")
        .groupBy("community_id")
        .agg(F.count("*").alias("vote_count"), quantiles.alias("delays"))
        .selectExpr(
            "community_id",
            "vote_count",
            *(
                f"delays[{index}] AS p{p}_seconds"
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the Jaccard similarity of the voter sets for every pair of communities.

    Each audience is aggregated into one theta sketch, so the pairwise cost is independent of the
    vote count. The smaller audience of a pair is passed first to make the intersection cheaper.
    """
    forum = Dataset.open(spark, source)
    votes = join_post_community(forum.votes.filter("vote_direction IN (1, -1)"), forum)
    audience_sketch = F.theta_sketch_agg("user_id", _AUDIENCE_BITS).alias("audience")
    audiences = materialize(votes.groupBy("community_id").agg(audience_sketch))
    audiences_with_size = audiences.withColumns(
        {
            "voters": F.theta_sketch_estimate("audience"),
            "group_size": F.lit(audiences.count()),
        }
    )
    sketches_by_size = (
        F.expr(f"IF(a.voters {op} b.voters, a, b).audience") for op in ("<=", ">")
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection(*sketches_by_size))
    return (
        tiled_pairs(audiences_with_size, [], "community_id", _COMMUNITIES_PER_BLOCK)
        .withColumn("shared", intersection_size)
        .selectExpr(
            "least(a.community_id, b.community_id) AS community_a",
            "greatest(a.community_id, b.community_id) AS community_b",
            "shared / greatest(a.voters + b.voters - shared, shared) AS overlap",
        )
    )
