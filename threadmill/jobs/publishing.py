"""Jobs that publish pages atomically: readers see the old pages until all new ones are written."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmill.defaults import PAGE_SIZE
from threadmill.jobs.journal import job
from threadmill.operators.feeds import (
    validate_sort_methods,
    get_visible_posts,
    with_scores,
)
from threadmill.operators.pages import front_pages, thread_pages
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.votes import get_tallies
from threadmill.sources.changes import replace

FRONT_PAGES = "front_pages"
THREAD_PAGES = "thread_pages"
PUBLISHED_SORT_METHODS = ("new", "top", "hot")


def front_page_lines(pages: DataFrame) -> DataFrame:
    """Select the display columns for each post on the published front pages."""
    return pages.selectExpr(
        "page", "sort_method", "rank", "id AS post_id", "title_html", "score_line"
    )


def publish_front_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sort_methods: Sequence[str] = PUBLISHED_SORT_METHODS,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Render and publish the site-wide and per-community feeds, partitioned by sort method."""
    validate_sort_methods(sort_methods)
    with job(spark, source, target) as (forum, output):
        scored_posts = with_scores(get_visible_posts(forum), get_tallies(forum), as_of)
        emoji = EmojiDictionary(forum.table("emoji_codes"))
        pages = front_pages(forum, scored_posts, emoji, sort_methods, size)
        output = output.commit(
            [replace(FRONT_PAGES, pages, partition_by=["sort_method"])]
        )
    return front_page_lines(output.table(FRONT_PAGES))


def publish_thread_pages(
    spark: SparkSession, source: str, target: str | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Publish one document per post, with its title and latest comments as safe HTML.

    Returns one row per page entry: the post at ``position`` 0, followed by its comments.
    """
    with job(spark, source, target) as (forum, output):
        emoji = EmojiDictionary(forum.table("emoji_codes"))
        pages = thread_pages(forum, get_tallies(forum), emoji, size)
        output = output.commit([replace(THREAD_PAGES, pages)])
    entries_expr = """concat(
        array(struct(bigint(NULL) AS comment_id, title_html AS html, byline)),
        transform(comments, c -> struct(c.id AS comment_id, c.html AS html, c.byline AS byline))
    )"""
    exploded = output.table(THREAD_PAGES).selectExpr(
        "id AS post_id", f"posexplode({entries_expr}) AS (position, entry)"
    )
    return exploded.select("post_id", "position", "entry.*")
