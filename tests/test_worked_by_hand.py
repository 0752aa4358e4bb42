"""Report tests on small datasets, with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.helpers import row_multiset, write_export
from threadmill.jobs.votes import vote_history
from threadmill.plans.access import session_lifetimes
from threadmill.plans.lookups import missing_pages
from threadmill.plans.scores import (
    daily_top_feeds,
    feeds_after_deletions,
    score_at_view,
)
from threadmill.plans.traffic import browsing_visits, post_view_conversion

MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes):
    return datetime(2030, 5, 1) + timedelta(minutes=minutes)


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def request(seq, path, token=None, minute=0, body=None):
    """Build a request log row. Session tokens are dummy test values."""
    method = "POST" if body else "GET"
    cookie = token and f"SESSION={token}"
    return dict(
        seq=seq,
        ts=timestamp_at(minute),
        method=method,
        path=path,
        cookie=cookie,
        body=body,
    )


# Post 3 has no author and is hidden. Posts 1 and 2 have initial scores of 2 and 1.
FORUM = {
    "users": rows("id", (1,), (2,), (3,)),
    "communities": rows("id name", (1, "Cats")),
    "posts": rows("id user_id community_id", (1, 1, 1), (2, 1, 1), (3, None, 1)),
    "votes": rows(
        "seq user_id post_id vote_direction", (5, 2, 1, 1), (6, 3, 1, 1), (7, 1, 2, 1)
    ),
    "vote_log": rows(
        "seq ts user_id post_id vote_direction",
        (4, timestamp_at(0), 2, 1, "-1"),
        (10, timestamp_at(1), 2, 1, "1"),
        (20, timestamp_at(MINUTES_PER_DAY), 2, 1, "-1"),
        (20, timestamp_at(MINUTES_PER_DAY), 2, 1, "-1"),
        (25, timestamp_at(MINUTES_PER_DAY), 2, 1, "up"),
        (30, timestamp_at(2 * MINUTES_PER_DAY), 1, 2, "-1"),
    ),
}


@pytest.fixture
def export(tmp_path_factory):
    return lambda **tables: write_export(
        tmp_path_factory.mktemp("case"), **{**FORUM, **tables}
    )


def test_score_at_view_counts_only_earlier_votes(spark, export):
    views = [request(15, "/post/1"), request(26, "/post/+1"), request(29, "/post/2")]
    source = export(
        request_log=[*views, *views, request(40, "/post/3"), request(41, "/post/9")]
    )
    expected = [(15, 1, 2, 2, 0), (26, 1, 0, 1, 1), (29, 2, 1, 1, 0)]
    assert row_multiset(score_at_view(spark, source)) == row_multiset(expected)


def test_daily_top_feeds_track_rank_changes(spark, export):
    day1, day2, day3 = (date(2030, 5, day) for day in (1, 2, 3))
    assert row_multiset(daily_top_feeds(spark, export(), day1, day3)) == row_multiset(
        [
            *[(day1, 1, 1, 2, None), (day1, 2, 2, 1, None)],
            *[(day2, 1, 2, 1, 2), (day2, 2, 1, 0, 1)],
            *[(day3, 1, 1, 0, 2), (day3, 2, 2, -1, 1)],
        ]
    )


def test_user_deletion_cascades_to_votes(spark, export):
    source = export(deletions=rows("seq kind user_id", (1, "user", 2), (2, "user", 3)))
    expected = [(1, 1, 2, 1, 1, 2), (1, 2, 1, 0, 2, 1)]
    assert row_multiset(feeds_after_deletions(spark, source)) == row_multiset(expected)


def test_vote_history_adds_version_only_on_direction_change(spark, export):
    assert row_multiset(vote_history(spark, export())) == row_multiset(
        [
            *[
                (2, 1, 1, 1, 5, 20, None),
                (2, 1, 2, -1, 20, None, timestamp_at(MINUTES_PER_DAY)),
            ],
            *[
                (1, 2, 1, 1, 7, 30, None),
                (1, 2, 2, -1, 30, None, timestamp_at(2 * MINUTES_PER_DAY)),
            ],
            (3, 1, 1, 1, 6, None, None),
        ]
    )


def test_sessions_for_same_token_do_not_overlap(spark, export):
    events = [
        (2, "login", 2),
        (4, "logout", None),
        (5, "logout", None),
        (7, "login", 3),
    ]
    source = export(
        sessions=rows("id user_id token", (1, 1, "t")),
        session_log=[
            dict(seq=n, ts=timestamp_at(n), kind=k, token="t", user_id=u)
            for n, k, u in events
        ],
        request_log=[request(seq, "/", "t") for seq in (1, 3, 3, 4, 6, 7, 8)],
    )
    assert row_multiset(session_lifetimes(spark, source)) == row_multiset(
        [
            ("t", 1, 1, None, None, 4, timestamp_at(4), 3),
            ("t", 2, 3, 7, timestamp_at(7), None, None, 1),
        ]
    )


def test_visit_ends_when_inactivity_exceeds_30_minutes(spark, export):
    log = [
        request(1, "/a", "t", 0),
        request(2, "/c", "t", 60),
        request(3, "/d", "t", 90.1),
    ]
    log += [request(4, "/vote", "t", 30, "postId=1"), request(5, "/", None, 75)]
    assert row_multiset(
        browsing_visits(spark, export(request_log=log * 2))
    ) == row_multiset(
        [
            ("t", 1, timestamp_at(0), timestamp_at(60), 3, 1, "/a", "/c"),
            ("t", 2, timestamp_at(90.1), timestamp_at(90.1), 1, 0, "/d", "/d"),
        ]
    )


def test_view_conversion_uses_30_minute_attribution_window(spark, export):
    views = [
        request(seq, "/post/1", "t", minute)
        for seq, minute in enumerate((9, 10, 39, 40))
    ]
    reactions = [
        request(5, "/vote", "t", 40, "postId=1"),
        request(6, "/createComment", "t", 70, "postId=1"),
        request(7, "/createComment", "other", 11, "postId=1"),
        request(8, "/vote", "t", 12, "postId=2"),
    ]
    source = export(request_log=[*views, *reactions, request(9, "/post/2")])
    assert row_multiset(post_view_conversion(spark, source)) == row_multiset(
        [(1, 4, 2, 1, 0.75)]
    )


def test_missing_pages_are_classified_by_reason(spark, export):
    valid_paths = [
        "/",
        "/post/1",
        "/r/CATS",
        "/sort/hot",
        "/createPost",
        "/static/a.css",
    ]
    missing_paths = {
        "/vote": "no_route",
        "/createComment": "no_route",
        "/nowhere": "no_route",
        "/sort/new": "unknown_sort",
        "/r/dogs": "unknown_community",
        "/post/x": "unknown_post",
        "/post/3": "hidden_post",
    }
    log = [
        request(seq, path) for seq, path in enumerate([*valid_paths, *missing_paths])
    ]
    source = export(request_log=[*log, *log, request(99, "/vote", body="postId=1")])
    assert row_multiset(missing_pages(spark, source)) == row_multiset(
        (*entry, 1) for entry in missing_paths.items()
    )
