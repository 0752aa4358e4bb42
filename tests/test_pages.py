"""Tests for feeds, post pages and their publishing jobs."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.helpers import row_multiset, run_sql, write_export
from tests.one_by_one import (
    escaped,
    integer_of,
    reference_render,
    reference_replace_emoji,
)
from threadmill.jobs.publishing import (
    THREAD_PAGES,
    publish_front_pages,
    publish_thread_pages,
)
from threadmill.operators.deletes import build_account_deletion_changes
from threadmill.operators.feeds import feed, get_post_by_id
from threadmill.operators.rendering import MAX_INLINE_BYTES
from threadmill.operators.threads import get_post_comments
from threadmill.plans.feeds import feed_hot, feed_page
from threadmill.plans.posts import post_comments, post_page_by_id
from threadmill.plans.text import expand_emoji, render_markup
from threadmill.sources.dataset import Dataset
from threadmill.sql import expand_subqueries, load_statements

AS_OF = datetime(2018, 9, 10, 12)

# Post ID -> (author ID, community ID, creation time, {voter ID: vote direction}).
EXAMPLE_POSTS = {
    1: (1, 1, datetime(2018, 9, 4, 12), {1: 1, 2: 1, 3: 1}),
    2: (2, 1, datetime(2018, 9, 10, 11), {1: 1, 2: 1, 3: -1}),
    3: (3, 2, datetime(2018, 9, 9, 12), {}),
    4: (None, 2, datetime(2018, 9, 10, 10), {1: 1}),
    5: (1, 3, datetime(2018, 9, 10, 11, 30), {2: -1, 3: 0}),
    6: (2, None, datetime(2018, 9, 10, 9), {}),
    7: (4, 3, AS_OF, {4: 1}),
    8: (3, 1, datetime(2018, 9, 9, 12), {1: 1, 4: 1}),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    export_path = write_export(
        tmp_path_factory.mktemp("worked"),
        users=[{"id": id_, "username": f"user {id_}"} for id_ in range(1, 5)],
        communities=[{"id": id_, "name": f"community {id_}"} for id_ in range(1, 4)],
        posts=[
            {
                "id": id_,
                "user_id": user,
                "community_id": community,
                "created_at": created_at,
            }
            for id_, (user, community, created_at, _) in EXAMPLE_POSTS.items()
        ],
        votes=[
            {"post_id": id_, "user_id": user, "vote_direction": direction}
            for id_, (*_, votes) in EXAMPLE_POSTS.items()
            for user, direction in votes.items()
        ],
        post_comments=[
            {
                "id": id_,
                "post_id": 1,
                "user_id": 1 if id_ < 30 else None,
                "created_at": AS_OF,
            }
            for id_ in range(1, 31)
        ],
    )
    return Dataset.open(spark, export_path)


@pytest.fixture(scope="module")
def emoji(awkward_rows):
    return {row["code"]: row["emoji"] for row in awkward_rows["emoji_codes"]}


def html(text, emoji):
    return reference_replace_emoji(reference_render(text), emoji)[0]


def ids(df):
    return [row.id for row in df.collect()]


@pytest.mark.parametrize(
    ("sort_method", "expected"),
    [
        ("new", [7, 5, 2, 8, 3, 1]),
        ("top", [1, 8, 7, 2, 3, 5]),
        ("hot", [7, 2, 8, 1, 3, 5]),
        ("hot_literal", [1, 8, 3, 2, 5, 7]),
    ],
)
def test_feed_orders_posts_by_sort_method(worked, sort_method, expected):
    assert ids(feed(worked, sort_method, as_of=AS_OF)) == expected


def test_hot_feed_without_as_of_ranks_recent_post_above_older_higher_scoring_post(
    spark, tmp_path
):
    age_by_vote_count = {2: timedelta(hours=1), 3: timedelta(days=300)}
    export_path = write_export(
        tmp_path,
        users=[{"id": 1}],
        communities=[{"id": 1}],
        posts=[
            {
                "id": vote_count,
                "user_id": 1,
                "community_id": 1,
                "created_at": datetime.now() - age,
            }
            for vote_count, age in age_by_vote_count.items()
        ],
        votes=[
            {"post_id": n, "user_id": u, "vote_direction": 1}
            for n in age_by_vote_count
            for u in range(n)
        ],
    )
    assert ids(feed_hot(spark, export_path)) == [2, 3]


def test_feed_applies_community_filter_and_page_size(worked):
    assert ids(feed(worked, "new", community_id=1)) == [2, 8, 1]
    assert ids(feed(worked, "top", community_id=1, size=2)) == [1, 8]
    assert ids(feed(worked, "new", community_id=99)) == []
    assert ids(feed(worked, "hot_literal", size=2)) == [1, 8]
    assert ids(feed(worked, "top", size=5000)) == [1, 8, 7, 2, 3, 5]


def test_get_post_by_id_returns_only_visible_posts(worked):
    (post,) = get_post_by_id(worked, 2).collect()
    assert (post.vote_score, post.num_upvotes, post.num_downvotes) == (1, 2, 1)
    assert (post.user.username, post.community.name) == ("user 2", "community 1")
    assert [ids(get_post_by_id(worked, id_)) for id_ in (4, 6, 99)] == [[], [], []]


def test_comments_without_author_are_filtered_before_limit(worked):
    assert ids(get_post_comments(worked, 1)) == list(range(29, 4, -1))


def test_user_deletion_updates_scores_of_other_users_posts(spark, worked, target):
    updated_dataset = worked.continued_at(target).commit(
        build_account_deletion_changes(worked, spark.range(1, 2))
    )
    page_df = feed(updated_dataset, "top").select("id", "vote_score")
    assert page_df.collect() == [(8, 1), (7, 1), (3, 0), (2, 0)]


def test_markup_rendering_and_emoji_expansion_match_reference(spark, awkward, emoji):
    texts = run_sql(awkward, "SELECT 'post', id, title FROM posts")
    texts += run_sql(awkward, "SELECT 'comment', id, text FROM post_comments")
    assert row_multiset(render_markup(spark, awkward)) == row_multiset(
        (*key, reference_render(text)) for *key, text in texts
    )
    expanded = [(*key, *reference_replace_emoji(text, emoji)) for *key, text in texts]
    assert row_multiset(expand_emoji(spark, awkward)) == row_multiset(expanded)


def test_post_comments_returns_latest_comments_for_requested_posts(
    spark, awkward, awkward_rows, emoji
):
    paths = [
        row["path"] for row in awkward_rows["request_log"] if row["method"] == "GET"
    ]
    requested_ids = {integer_of(path.removeprefix("/post/")) for path in paths}
    latest_comments_sql = f"SELECT post_id, rank, username, text FROM ({load_statements()['comments_per_post']})"
    expected = [
        (*row, html(text, emoji))
        for *row, text in run_sql(awkward, latest_comments_sql)
    ]
    comments_df = post_comments(spark, awkward).select(
        "post_id", "rank", "user.username", "html"
    )
    assert row_multiset(comments_df) == row_multiset(
        row for row in expected if row[0] in requested_ids
    )


@pytest.mark.parametrize("query", [feed_page, post_comments])
def test_joined_and_inlined_emoji_dictionaries_give_same_output(
    spark, awkward, awkward_rows, tmp_path, query
):
    codes = [
        *awkward_rows["emoji_codes"],
        {"code": "unused", "emoji": "x" * MAX_INLINE_BYTES},
    ]
    inlined_df = query(spark, awkward)
    joined_df = query(
        spark, write_export(tmp_path, **{**awkward_rows, "emoji_codes": codes})
    )
    assert joined_df.dtypes == inlined_df.dtypes and row_multiset(
        joined_df
    ) == row_multiset(inlined_df)
    assert query is not feed_page or joined_df.collect() == inlined_df.collect()


def test_post_page_by_id_matches_published_page(spark, awkward, target):
    publish_thread_pages(spark, awkward, target)
    published_pages = {
        page.id: (
            *(
                page.id,
                page.title_html,
                page.url,
                page.user.username,
                page.community.name,
            ),
            *(page.vote_score, page.num_upvotes, page.num_downvotes),
            [(comment.id, comment.html, comment.byline) for comment in page.comments],
        )
        for page in Dataset.open(spark, target).table(THREAD_PAGES).collect()
    }
    requested_ids = run_sql(
        awkward, f"SELECT id FROM ({load_statements()['post_detail']})"
    )
    assert row_multiset(post_page_by_id(spark, awkward)) == row_multiset(
        published_pages[id_] for (id_,) in requested_ids
    )
    most_commented_id = max(
        published_pages, key=lambda id_: len(published_pages[id_][-1])
    )
    for lookup_ids in (most_commented_id, [most_commented_id, -1, most_commented_id]):
        assert row_multiset(
            post_page_by_id(spark, awkward, lookup_ids)
        ) == row_multiset([published_pages[most_commented_id]])


def test_publish_rejects_unknown_sort_method_before_writing(spark, awkward, target):
    with pytest.raises(ValueError, match="best"):
        publish_front_pages(spark, awkward, target, sort_methods=["top", "best"])
    assert not Path(target).exists()


def test_rerun_overwrites_thread_pages(spark, awkward, emoji, target):
    entries_sql = """
        SELECT id, 0, NULL, title, username, created_at FROM {{post_views}}
        UNION ALL
        SELECT post_id, rank, comment_id, text, username, created_at FROM {{newest_comments}}
        WHERE post_id IN (SELECT id FROM {{post_views}})"""
    expected = [
        (*key, html(text, emoji), f"submitted by {escaped(username)} on {created_at}")
        for *key, text, username, created_at in run_sql(
            awkward, expand_subqueries(entries_sql)
        )
    ]
    publish_thread_pages(spark, awkward, target, size=1)
    assert row_multiset(publish_thread_pages(spark, awkward, target)) == row_multiset(
        expected
    )
