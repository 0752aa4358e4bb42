"""End-to-end streaming pipeline that builds the forum's tables and pages from raw requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmill.defaults import PAGE_SIZE
from threadmill.forum import Forum
from threadmill.frames import filter_by_foreign_key, split_by_candidate_keys, union_all
from threadmill.jobs.publishing import (
    FRONT_PAGES,
    PUBLISHED_SORT_METHODS,
    THREAD_PAGES,
    front_page_lines,
)
from threadmill.jobs.requests import validate_new_requests, build_request_changes
from threadmill.operators.constraints import accepted
from threadmill.operators.feeds import get_scores_from_tallies, build_tally_table
from threadmill.operators.pages import front_pages, thread_pages
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.requests import (
    CREATE_COMMENT,
    CREATE_POST,
    SIGNUP,
    VOTE,
    is_route,
)
from threadmill.operators.votes import TALLIES, TALLY_INPUTS
from threadmill.schema import COMMENTS, POSTS, TABLES, VOTES
from threadmill.sources.changes import replace, upsert
from threadmill.sources.dataset import Dataset
from threadmill.sources.ranges import POST_PARTITIONING
from threadmill.sources.scratch import materialize
from threadmill.streaming.arrivals import Arrivals
from threadmill.streaming.runner import LogStream

_PAGE_INPUTS = (*TALLY_INPUTS, COMMENTS.name)


def stream_site(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrivals: Arrivals | None = None,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain the six forum tables, tallies, feeds and thread pages from raw requests.

    Each batch commits its tables and pages atomically, so they are always consistent. After the
    first batch, only the affected posts are re-aggregated and re-rendered. Returns the rendered
    front page lines.
    """
    logs = ["request_log", "session_log"]
    stream = LogStream(
        spark, source, target, arrivals, "site", logs, backfill_batches=2
    )
    emoji = EmojiDictionary(stream.tables().table("emoji_codes"))

    def stage_batch(
        forum: Dataset, request_log: DataFrame, session_log: DataFrame
    ) -> Dataset:
        validated = validate_new_requests(forum, request_log, session_log)
        site = forum.stage(build_request_changes(forum, validated))
        if all(
            forum.is_current(table, _PAGE_INPUTS) for table in (TALLIES, THREAD_PAGES)
        ):
            affected = _prefilter_forum(
                site, _get_affected_posts(forum, accepted(validated))
            )
            tallies = materialize(build_tally_table(affected))
            threads = upsert(
                THREAD_PAGES, thread_pages(affected, tallies, emoji, size), ["id"]
            )
            site = site.stage(
                [upsert(TALLIES, tallies, ["post_id"]).kept_in(POST_PARTITIONING)]
            )
        else:
            site = site.stage([replace(TALLIES, build_tally_table(site))])
            threads = replace(
                THREAD_PAGES, thread_pages(site, site.table(TALLIES), emoji, size)
            )
        scored = get_scores_from_tallies(site.table(TALLIES), as_of)
        feeds = front_pages(site, scored, emoji, PUBLISHED_SORT_METHODS, size)
        return site.stage([threads, replace(FRONT_PAGES, feeds, ["sort_method"])])

    return front_page_lines(stream.run_in_step(stage_batch).table(FRONT_PAGES))


def _prefilter_forum(forum: Forum, post_ids: DataFrame) -> Forum:
    """Filter the forum to ``post_ids``: exactly for posts, approximately for votes and comments.

    The approximate filter avoids a shuffle. Its few false positives are harmless because they
    do not join to any post.
    """
    tables = {name: forum.table(name) for name in TABLES}
    for table, column in ((POSTS, "id"), (VOTES, "post_id"), (COMMENTS, "post_id")):
        tables[table.name], _ = split_by_candidate_keys(
            tables[table.name], [column], post_ids.toDF(column)
        )
    return Forum(
        {
            **tables,
            POSTS.name: filter_by_foreign_key(tables[POSTS.name], "id", post_ids),
        }
    )


def _get_affected_posts(forum: Forum, accepted_requests: DataFrame) -> DataFrame:
    """Return the IDs of the posts whose pages are affected by the accepted requests.

    Signups are included because they make visible any existing post or comment that already
    references the new user ID.
    """
    new_users = accepted_requests.filter(is_route(SIGNUP))
    post_id_dfs = [
        accepted_requests.filter(is_route(CREATE_POST)).select("id"),
        accepted_requests.filter(is_route(VOTE, CREATE_COMMENT)).selectExpr(
            "post_id AS id"
        ),
        filter_by_foreign_key(forum.posts, "user_id", new_users).select("id"),
        filter_by_foreign_key(forum.comments, "user_id", new_users).selectExpr(
            "post_id AS id"
        ),
    ]
    return materialize(union_all(post_id_dfs).distinct())
