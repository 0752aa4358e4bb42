"""Tests for sketch error bounds, using inputs large enough to force approximation."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.helpers import run_sql, write_export
from threadmill.plans.communities import (
    approx_active_users,
    approx_audience_overlap,
    approx_vote_delay,
)
from threadmill.plans.traffic import approx_busiest_pages

pytestmark = pytest.mark.usefixtures("like_a_cluster")

START = datetime(2024, 1, 1)
VOTES_WITH_COMMUNITY_SQL = "votes v JOIN posts p ON p.id = v.post_id JOIN communities c ON c.id = p.community_id"


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write an export whose posts are voted on by overlapping ranges of users.

    Four communities have one post each; a fifth post references a missing community.
    """
    rng = random.Random(7)
    voter_id_ranges = [
        range(60_000),
        range(20_000, 80_000),
        range(500, 60_000),
        range(-9, 0),
        range(99),
    ]
    return write_export(
        tmp_path_factory.mktemp("crowd"),
        communities=[{"id": id_} for id_ in (0, 1, 2, 3, 9)],
        posts=[
            {"id": id_, "community_id": id_, "created_at": START} for id_ in range(5)
        ],
        votes=[
            {
                "post_id": post_id,
                "user_id": user_id,
                "vote_direction": rng.choice((1,) * 20 + (-1, 0, None)),
                "created_at": START
                + timedelta(seconds=int(rng.expovariate(1e-6)) - 1000),
            }
            for post_id, user_ids in enumerate(voter_id_ranges)
            for user_id in user_ids
        ],
        request_log=[
            {
                "method": rng.choice(("GET",) * 9 + ("POST",)),
                "path": f"/{int(1e8 ** rng.random())}",
            }
            for _ in range(150_000)
        ],
    )


def test_busiest_pages(spark, crowd):
    query = "SELECT path, count(*) FROM request_log WHERE method = 'GET' GROUP BY path"
    exact_counts = dict(run_sql(crowd, query))
    total = sum(exact_counts.values())
    rows = approx_busiest_pages(spark, crowd).collect()
    assert {path for path in exact_counts if exact_counts[path] >= total / 1000} <= {
        row.path for row in rows
    }
    for path, estimate, reported_total in rows:
        assert exact_counts[path] >= total / 2000
        assert abs(estimate - exact_counts[path]) <= total / 2000
        assert reported_total == total


def test_active_users(spark, crowd):
    query = f"SELECT c.id, v.created_at::DATE, list(v.user_id) FROM {VOTES_WITH_COMMUNITY_SQL} GROUP BY ALL"
    daily_users = {
        (community, day): set(ids) for community, day, ids in run_sql(crowd, query)
    }
    rows = approx_active_users(spark, crowd).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_users)
    for community, day, daily_estimate, trailing_estimate in rows:
        trailing_users = (
            daily_users.get((community, day - timedelta(days=lag)), ())
            for lag in range(28)
        )
        assert daily_estimate == pytest.approx(
            len(daily_users[community, day]), rel=0.05, abs=2
        )
        assert trailing_estimate == pytest.approx(
            len(set().union(*trailing_users)), rel=0.05, abs=2
        )


def test_vote_delay(spark, crowd):
    query = f"""SELECT c.id, list_sort(list(date_sub('second', p.created_at, v.created_at)))
                 FROM {VOTES_WITH_COMMUNITY_SQL} WHERE v.created_at >= p.created_at GROUP BY ALL"""
    delays = dict(run_sql(crowd, query))
    rows = approx_vote_delay(spark, crowd).collect()
    assert {row[:2] for row in rows} == {(id_, len(delays[id_])) for id_ in delays}
    for community, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays[community], estimate) + 1
            max_rank = bisect_right(delays[community], estimate)
            rank_tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_audience_overlap(spark, crowd):
    query = f"""SELECT c.id, list(v.user_id) FROM {VOTES_WITH_COMMUNITY_SQL}
                 WHERE abs(vote_direction) = 1 GROUP BY ALL"""
    voters = {community: set(ids) for community, ids in run_sql(crowd, query)}
    exact_jaccard = {
        (a, b): len(voters[a] & voters[b]) / len(voters[a] | voters[b])
        for a, b in combinations(sorted(voters), 2)
    }
    estimates = {
        (a, b): jaccard
        for a, b, jaccard in approx_audience_overlap(spark, crowd).collect()
    }
    assert estimates == pytest.approx(exact_jaccard, abs=0.02)
