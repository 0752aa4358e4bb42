"""Ranked post feeds, and the nested post records shown on pages.

Posts are ranked on a narrow projection. Titles, links, authors and communities are joined
afterwards, only for the posts selected for a page.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.defaults import PAGE_SIZE, resolve_as_of
from threadmill.forum import Forum
from threadmill.frames import MAX_BROADCAST_IDS, filter_by_foreign_key
from threadmill.functions.times import timestamp_literal, seconds_between
from threadmill.operators.ranking import top, top_per_group
from threadmill.operators.votes import COUNTS, get_tallies, tally_votes, with_counts
from threadmill.schema import COMMENTS, COMMUNITIES, POSTS, TABLES, USERS, VOTES, Table
from threadmill.sources.scratch import materialize

# Sort keys for each sort method. Remaining ties are broken by descending post id.
SORT_METHODS = {
    "new": (("created_at", F.desc),),
    "top": (("vote_score", F.desc),),
    "hot": (("hot_score", F.desc),),
    "hot_literal": (("created_at", F.asc), ("vote_score", F.desc)),
}

POST_VIEW = [
    "id",
    "title",
    "url",
    "created_at",
    "updated_at",
    *COUNTS,
    "user",
    "community",
]

_MAX_BROADCAST_PAGE = 1000


def validate_sort_methods(sort_methods: Sequence[str]) -> None:
    if not sort_methods or not set(sort_methods) <= set(SORT_METHODS):
        raise ValueError(
            f"sort orders must be among {list(SORT_METHODS)}, not {sort_methods!r}"
        )


def get_sort_order(sort_method: str) -> list[Column]:
    validate_sort_methods([sort_method])
    return [
        *(direction(key) for key, direction in SORT_METHODS[sort_method]),
        F.desc("post_id"),
    ]


def order_by_method(sort_methods: Sequence[str]) -> list[Column]:
    """Return sort expressions that order rows sharing a ``sort_method`` by that method's keys."""
    validate_sort_methods(sort_methods)
    sort_keys = [
        direction(F.expr(f"IF(sort_method = '{method}', {key}, NULL)"))
        for method in sort_methods
        for key, direction in SORT_METHODS[method]
    ]
    return [*sort_keys, F.desc("post_id")]


def hot_score(as_of: datetime | None) -> Column:
    """Return the vote score divided by age in seconds (at least 1) at ``as_of``, by default now."""
    age = seconds_between(F.col("created_at"), timestamp_literal(resolve_as_of(as_of)))
    return F.col("vote_score") / F.greatest(age, F.lit(1))


def get_visible_posts(forum: Forum) -> DataFrame:
    """Return the posts whose author and community both exist, keyed by ``post_id``."""
    posts = forum.posts.withColumnRenamed("id", "post_id")
    return filter_by_foreign_key(
        filter_by_foreign_key(posts, "community_id", forum.communities),
        "user_id",
        forum.users,
    )


def with_scores(
    posts: DataFrame, tallies: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Project posts to their ranking columns: ids, creation time, ``COUNTS`` and ``hot_score``."""
    posts_with_counts = with_counts(
        posts.select("post_id", "community_id", "created_at"), tallies
    )
    return posts_with_counts.withColumn("hot_score", hot_score(as_of))


def build_tally_table(forum: Forum) -> DataFrame:
    """Return every post's ``COUNTS``, denormalized so that feeds can be ranked without a join."""
    posts = forum.posts.selectExpr(
        "id AS post_id", "community_id", "user_id", "created_at"
    )
    community_ids = forum.communities.selectExpr("id AS home")
    flagged_df = (
        posts.join(community_ids, F.expr("community_id = home"), "left")
        .join(
            forum.users.selectExpr("id AS author"), F.expr("user_id = author"), "left"
        )
        .withColumn("visible", F.expr("home IS NOT NULL AND author IS NOT NULL"))
    )
    return with_counts(
        flagged_df.drop("user_id", "home", "author"), tally_votes(forum.votes)
    )


def get_scores_from_tallies(tallies: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the visible posts from ``build_tally_table``, with the schema of ``with_scores``."""
    return (
        tallies.filter("visible")
        .drop("visible")
        .withColumn("hot_score", hot_score(as_of))
    )


def rank_feeds(
    scored_posts: DataFrame,
    sort_methods: Sequence[str],
    size: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``size`` posts for each ``sort_method`` and ``per`` group, in one shuffle."""
    sort_order = order_by_method(sort_methods)
    exploded_df = scored_posts.withColumn(
        "sort_method", F.explode(F.lit(sorted(set(sort_methods))))
    )
    return top_per_group(exploded_df, [*per, "sort_method"], sort_order, size)


def post_views(
    forum: Forum, selected_posts: DataFrame, one_page: bool = False
) -> DataFrame:
    """Enrich ``selected_posts`` with the post columns and the nested ``user`` and ``community``.

    Rows are joined on ``post_id``, and hidden or unknown posts are dropped. Set ``one_page`` when
    the input has a bounded size, so that it is broadcast and no table is shuffled.
    """
    df = selected_posts.drop("community_id", "created_at")
    posts = (F.broadcast(df) if one_page else df).join(
        _get_posts_with_join_key(forum), "post_id"
    )
    return _with_parents(forum, posts, one_page)


def build_post_views(forum: Forum, tallies: DataFrame) -> DataFrame:
    """Build the view of every visible post, with its counts from ``tallies``.

    Authors are joined before counts, so a later join on ``post_id`` does not reshuffle the text.
    """
    posts_with_authors = _get_posts_with_join_key(forum).join(
        _nest_parent_table(forum, "user", USERS), "user_id"
    )
    posts_with_counts = with_counts(
        posts_with_authors, tallies.select("post_id", *COUNTS)
    )
    return posts_with_counts.join(
        _nest_parent_table(forum, "community", COMMUNITIES), "community_id"
    )


def _get_posts_with_join_key(forum: Forum) -> DataFrame:
    return forum.posts.withColumn("post_id", F.col("id"))


def _nest_parent_table(forum: Forum, struct_name: str, table: Table) -> DataFrame:
    return forum.table(table.name).selectExpr(
        f"id AS {struct_name}_id",
        f"struct({', '.join(table.columns)}) AS `{struct_name}`",
    )


def _with_parents(forum: Forum, posts: DataFrame, one_page: bool) -> DataFrame:
    for struct_name, table in (("community", COMMUNITIES), ("user", USERS)):
        parent_df = _nest_parent_table(forum, struct_name, table)
        posts = (F.broadcast(posts) if one_page else posts).join(
            parent_df, f"{struct_name}_id"
        )
    return posts


def restrict_to_posts(forum: Forum, post_ids: DataFrame) -> Forum:
    """Return the forum with its posts, votes and comments filtered to ``post_ids``."""
    tables = {name: forum.table(name) for name in TABLES}
    for table, column in ((POSTS, "id"), (VOTES, "post_id"), (COMMENTS, "post_id")):
        tables[table.name] = filter_by_foreign_key(tables[table.name], column, post_ids)
    return Forum(tables)


def restrict_to_authors(forum: Forum, author_ids: DataFrame) -> Forum:
    """Return the forum with its users filtered to ``author_ids``."""
    tables = {name: forum.table(name) for name in TABLES}
    return Forum(
        {**tables, USERS.name: filter_by_foreign_key(forum.users, "id", author_ids)}
    )


def feed(
    forum: Forum,
    sort_method: str = "new",
    community_id: int | None = None,
    size: int = PAGE_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a page of post views with ``rank`` and ``hot_score``, for the site or a community."""
    sort_order = get_sort_order(sort_method)
    posts = get_visible_posts(forum).select("post_id", "community_id", "created_at")
    if community_id is not None:
        posts = posts.filter(F.col("community_id") == community_id)
    # If the candidate posts are few enough to broadcast, aggregate only their votes.
    if sort_method == "new":
        posts = top(posts, sort_order, size)
        can_broadcast = size <= MAX_BROADCAST_IDS
    elif sort_method == "hot_literal" or community_id is not None:
        posts = materialize(
            _get_oldest_posts(posts, size) if sort_method == "hot_literal" else posts
        )
        can_broadcast = posts.count() <= MAX_BROADCAST_IDS
    else:
        can_broadcast = False
    tallies = get_tallies(
        forum, F.broadcast(posts.selectExpr("post_id AS id")) if can_broadcast else None
    )
    page = top(with_scores(posts, tallies, as_of), sort_order, size)
    views = post_views(forum, page, one_page=size <= _MAX_BROADCAST_PAGE)
    return views.select("rank", *POST_VIEW, "hot_score").orderBy("rank").limit(size)


def _get_oldest_posts(posts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` oldest posts, including ties on ``created_at``."""
    cutoff = posts.orderBy("created_at").limit(size).agg(F.max("created_at")).scalar()
    return posts.filter(F.col("created_at") <= cutoff)


def get_posts_by_id(forum: Forum, post_ids: DataFrame) -> DataFrame:
    """Return one view for each visible post listed in the ``post_id`` column of ``post_ids``."""
    post_counts = with_counts(post_ids.select("post_id").distinct(), get_tallies(forum))
    return post_views(forum, post_counts).select(POST_VIEW)


def get_post_by_id(forum: Forum, post_id: int) -> DataFrame:
    """Return one post's view, or no rows. The id filter is pushed down to both posts and votes."""
    post_id_df = forum.posts.filter(F.col("id") == post_id).selectExpr("id AS post_id")
    post_counts = with_counts(post_id_df, get_tallies(forum))
    return post_views(forum, post_counts, one_page=True).select(POST_VIEW)
