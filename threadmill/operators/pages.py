"""Ready-to-serve documents: front pages and thread pages with their text rendered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE
from threadmill.forum import Forum
from threadmill.frames import broadcast_if_small, union_all
from threadmill.functions.display import byline, community_link, score_line
from threadmill.operators.feeds import (
    POST_VIEW,
    build_post_views,
    restrict_to_authors,
    restrict_to_posts,
    order_by_method,
    post_views,
    rank_feeds,
)
from threadmill.operators.ranking import top_per_group
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.threads import COMMENT_VIEW, newest_comments, with_comments
from threadmill.operators.votes import COUNTS, get_tallies
from threadmill.sources.scratch import materialize


def _score_line() -> Column:
    return score_line(*map(F.col, COUNTS)).alias("score_line")


def _byline() -> Column:
    return byline(F.col("user.username"), F.col("created_at")).alias("byline")


def front_pages(
    forum: Forum,
    scored_posts: DataFrame,
    emoji: EmojiDictionary,
    sort_methods: Sequence[str],
    size: int,
) -> DataFrame:
    """Return a post view per ``page``, ``sort_method`` and ``rank``, for the site and communities.

    A post on the site-wide page is also on its community's page, so site-wide pages are ranked from
    those few rows rather than from all posts. Only their texts and authors are shuffled.
    """
    community_top_posts = materialize(
        rank_feeds(scored_posts, sort_methods, size, per=["community_id"])
    )
    filtered_forum = restrict_to_posts(
        forum, broadcast_if_small(community_top_posts.selectExpr("post_id AS id"))
    )
    author_ids = broadcast_if_small(
        materialize(filtered_forum.posts.selectExpr("user_id AS id"))
    )
    scoped_posts = community_top_posts.withColumn(
        "scope", F.expr("explode(array(community_id, NULL))")
    )
    ranked_posts = top_per_group(
        scoped_posts, ["scope", "sort_method"], order_by_method(sort_methods), size
    )
    views = post_views(restrict_to_authors(filtered_forum, author_ids), ranked_posts)
    views = emoji.render(views, "title", "title_html", ["id"])
    page_path = F.when(F.col("scope").isNull(), "/").otherwise(
        community_link(F.col("community.name"))
    )
    return views.select(
        page_path.alias("page"),
        "sort_method",
        "rank",
        *POST_VIEW,
        "title_html",
        _score_line(),
    )


def thread_pages(
    forum: Forum, tallies: DataFrame, emoji: EmojiDictionary, size: int
) -> DataFrame:
    """Build one document per visible post. Only the comments shown on the page are rendered."""
    latest_comments = newest_comments(forum.comments, forum.users, size)
    rendered_comments = emoji.render(latest_comments, "text", "html", ["id"])
    posts = emoji.render(
        build_post_views(forum, tallies), "title", "title_html", ["id"]
    )
    threads = with_comments(
        posts,
        rendered_comments.select("*", _byline()),
        [*COMMENT_VIEW, "html", "byline"],
    )
    return threads.select(
        *POST_VIEW, "title_html", _byline(), _score_line(), "comments"
    )


def get_pages_by_id(
    forum: Forum,
    post_ids: int | Sequence[int] | DataFrame,
    emoji: EmojiDictionary,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``thread_pages`` for one id, several ids, or a DataFrame's ``post_id`` column.

    Ids passed as integers are pushed down as filters to the scans of posts, votes and comments.
    """
    if isinstance(post_ids, DataFrame):
        ids_df = broadcast_if_small(
            materialize(post_ids.selectExpr("post_id AS id").distinct())
        )
    else:
        id_list = [post_ids] if isinstance(post_ids, int) else list(post_ids)
        ids_df = F.broadcast(forum.posts.select("id").filter(F.col("id").isin(id_list)))
    filtered_forum = restrict_to_posts(forum, ids_df)
    content_df = union_all([filtered_forum.posts, filtered_forum.comments])
    author_ids = broadcast_if_small(
        materialize(content_df.selectExpr("user_id AS id").distinct())
    )
    return thread_pages(
        restrict_to_authors(filtered_forum, author_ids),
        get_tallies(forum, ids_df),
        emoji,
        size,
    )
