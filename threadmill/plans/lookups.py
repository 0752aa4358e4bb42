"""Resolve the names and IDs in requests, and report paths that do not resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import with_pushdown_barrier, filter_by_foreign_key, union_all
from threadmill.functions.values import parse_integer
from threadmill.functions.web import path_parameter, percent_decode, route
from threadmill.operators.feeds import get_visible_posts
from threadmill.operators.names import with_name_owner
from threadmill.operators.requests import (
    CREATE_COMMENT,
    LOGIN,
    VOTE,
    get_community_page_views,
    decode,
    is_route,
)
from threadmill.sources.dataset import Dataset

# Supported sort pages under /sort/.
_SORT_PAGES = ("/sort/top", "/sort/hot")

# These routes accept form submissions but do not serve a page.
_POST_ONLY_PATHS = (VOTE.path, CREATE_COMMENT.path)


def _resolve_requested_names(
    requests: DataFrame, name_column: str, owners: DataFrame, owner_name_column: str
) -> DataFrame:
    deduplicated = (
        with_pushdown_barrier(requests.select("seq", name_column))
        .filter(F.col(name_column).isNotNull())
        .distinct()
    )
    name_counts = deduplicated.groupBy(name_column).agg(
        F.count("*").alias("request_count")
    )
    return with_name_owner(name_counts, name_column, owners, owner_name_column).select(
        name_column, "request_count", "holder.*"
    )


def user_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Count login requests per username variant and look up the matching user, if any."""
    forum = Dataset.open(spark, source)
    logins = decode(forum.table("request_log").filter(is_route(LOGIN)))
    logins_with_name = logins.withColumn("requested_name", F.col("form.username"))
    return _resolve_requested_names(
        logins_with_name, "requested_name", forum.users, "username"
    )


def community_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Count page requests per community name variant and look up the matching community, if any."""
    forum = Dataset.open(spark, source)
    views = get_community_page_views(forum.table("request_log"))
    return _resolve_requested_names(views, "requested_name", forum.communities, "name")


def missing_pages(spark: SparkSession, source: str) -> DataFrame:
    """Report paths that cannot be served from the stored tables, with reason and request count."""
    forum = Dataset.open(spark, source)
    requests = (
        forum.table("request_log")
        .filter("method = 'GET'")
        .select("seq", "path")
        .distinct()
    )
    path = F.col("path")
    pages = requests.groupBy("path").agg(F.count("*").alias("request_count"))
    pages = with_pushdown_barrier(pages).withColumns(
        {
            "route": route(path),
            "post_id": parse_integer(path_parameter(path, "/post/")),
            "requested_name": percent_decode(path_parameter(path, "/r/")),
        }
    )
    post_pages = pages.filter("route = '/post/'")
    matched_post_pages = filter_by_foreign_key(post_pages, "post_id", forum.posts)
    community_pages = with_name_owner(
        pages.filter("route = '/r/'"), "requested_name", forum.communities, "name"
    )
    missing_by_reason = {
        "no_route": pages.filter(
            (F.col("route") == "other") | path.isin(*_POST_ONLY_PATHS)
        ),
        "unknown_sort": pages.filter(
            (F.col("route") == "/sort/") & ~path.isin(*_SORT_PAGES)
        ),
        "unknown_community": community_pages.filter("holder IS NULL"),
        "unknown_post": post_pages.join(
            forum.posts, F.expr("post_id = id"), "left_anti"
        ),
        "hidden_post": matched_post_pages.join(
            get_visible_posts(forum), "post_id", "left_anti"
        ),
    }
    return union_all(
        df.select("path", F.lit(reason).alias("reason"), "request_count")
        for reason, df in missing_by_reason.items()
    )
