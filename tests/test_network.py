"""Tests comparing graph queries with brute force, on sample votes and worst-case graphs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import (
    row_multiset,
    create_dataframe,
    rows_scanned,
    run_sql,
    measure_shuffle,
    spy_on,
)
from threadmill.operators import graphs, similarity
from threadmill.operators.graphs import bipartite_core, connected_components, page_rank
from threadmill.operators.similarity import find_similar_posts
from threadmill.plans.network import engaged_core, user_influence, voting_rings
from threadmill.session import overridden

ENDORSEMENTS_SQL = """
    SELECT v.user_id, p.user_id, count(*) FROM votes v JOIN posts p ON p.id = v.post_id
    WHERE vote_direction = 1 AND v.user_id <> p.user_id
      AND v.user_id IN (SELECT id FROM users) AND p.user_id IN (SELECT id FROM users)
    GROUP BY ALL"""


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


def reference_page_rank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15))))


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_user_influence_matches_reference(spark, source):
    edges = run_sql(source, ENDORSEMENTS_SQL)
    expected_ranks = reference_page_rank(
        [id_ for (id_,) in run_sql(source, "SELECT id FROM users")], edges
    )
    supporter_counts = Counter(dst for _, dst, _ in edges)
    rows = user_influence(spark, source).collect()
    assert {row.user_id: row.influence for row in rows} == pytest.approx(
        expected_ranks, rel=0.001
    )
    assert all(row.supporters == supporter_counts[row.user_id] for row in rows)


def test_page_rank_converges_on_hub_with_long_chain(spark):
    edges = [(leaf, 0, 1) for leaf in range(25, 300)] + [
        (*edge, 3) for edge in pairwise(range(25))
    ]
    edges_df = create_dataframe(spark, "src long, dst long, weight long", edges)
    ranks_df = page_rank(spark.range(301), edges_df, damping=0.85, tolerance=0.001)
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(range(301), edges), rel=0.001
    )


def test_page_rank_iteration_shuffles_only_current_term(spark, like_a_cluster):
    rng = random.Random(3)
    nodes = range(1500)
    ranks = {}
    edges = [
        (src, dst, rng.randint(1, 99)) for src in nodes for dst in rng.sample(nodes, 3)
    ]
    edges_df = create_dataframe(spark, "src long, dst long, weight long", edges)

    def run_page_rank():
        ranks.update(
            page_rank(spark.range(len(nodes)), edges_df, 0.85, 0.001).collect()
        )

    shuffle_metrics = measure_shuffle(spark, run_page_rank)
    # The limit allows for an ID and one numeric value per row.
    assert 0 < shuffle_metrics["bytes"] < 20 * shuffle_metrics["rows"]
    assert ranks == pytest.approx(reference_page_rank(nodes, edges), rel=0.001)


def test_voting_rings_match_reference(spark, source):
    edges = {(src, dst) for src, dst, _ in run_sql(source, ENDORSEMENTS_SQL)}
    mutual_edges = [edge for edge in edges if edge[::-1] in edges]
    ring_by_user = reference_components(mutual_edges)
    partner_counts = Counter(src for src, _ in mutual_edges)
    ring_sizes = Counter(ring_by_user.values())
    expected = [
        (user, ring, ring_sizes[ring], partner_counts[user])
        for user, ring in ring_by_user.items()
    ]
    assert row_multiset(voting_rings(spark, source)) == row_multiset(expected)


def test_connected_components_on_long_chains_and_star(spark):
    shuffled_nodes = random.Random(5).sample(range(-200, 0), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    components_df = connected_components(
        create_dataframe(spark, "src long, dst long", edges)
    )
    assert row_multiset(components_df) == row_multiset(
        reference_components(edges).items()
    )


def test_engaged_core_matches_reference(spark, source):
    def compute_degrees(edges):
        return Counter(node for edge in edges for node in edge)

    vote_edges_sql = """SELECT ('user', user_id), ('post', post_id) FROM votes WHERE vote_direction IN (1, -1)
              AND user_id IN (SELECT id FROM users) AND post_id IN (SELECT id FROM posts)"""
    core_edges = run_sql(source, vote_edges_sql)
    initial_degrees = compute_degrees(core_edges)
    while low_degree_nodes := {
        node for node, degree in compute_degrees(core_edges).items() if degree < 5
    }:
        core_edges = [edge for edge in core_edges if low_degree_nodes.isdisjoint(edge)]
    expected = [
        (*node, initial_degrees[node], degree)
        for node, degree in compute_degrees(core_edges).items()
    ]
    assert expected
    assert row_multiset(engaged_core(spark, source)) == row_multiset(expected)


def test_bipartite_core_prunes_dangling_chain(spark):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    chain_edges = [
        edge for user in range(2, 8) for edge in ((user, user - 1), (user, user))
    ]
    core = bipartite_core(
        create_dataframe(spark, "user long, post long", cycle_edges + chain_edges),
        ("user", "post"),
        2,
    )
    assert row_multiset(core["user"]) == row_multiset([(0, 2, 2), (1, 2, 2)])
    assert row_multiset(core["post"]) == row_multiset([(0, 2, 2), (1, 3, 2)])


def test_bipartite_core_pruning_avoids_full_edge_scans(spark, monkeypatch):
    core_edges = [(user, post) for user in range(-99, 2) for post in range(-99, 2)]
    chain_edges = [
        edge for user in range(2, 5) for edge in ((user, user - 1), (user, user))
    ]
    edges_df = create_dataframe(spark, "user long, post long", core_edges + chain_edges)
    scanned_row_counts = spy_on(monkeypatch, graphs, "_edges_of", rows_scanned)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "500"}):
        assert bipartite_core(edges_df, ("user", "post"), 2)["user"].count() == 101
    assert len(scanned_row_counts) == 6 and 0 < max(scanned_row_counts) <= 500


@pytest.mark.parametrize(
    ("prolific_users", "their_upvotes"),
    [(0, 0), (1, 130), (5, 130), (12, 60), (66, 130)],
)
def test_similar_posts_are_exact_without_generating_pairs_for_prolific_users(
    spark, monkeypatch, prolific_users, their_upvotes
):
    rng = random.Random(6)
    upvoters_by_post = defaultdict(set)
    non_prolific_pair_count = 0
    for user in range(300):
        num_upvotes = their_upvotes if user < prolific_users else rng.randrange(9)
        non_prolific_pair_count += math.comb(num_upvotes, 2) * (user >= prolific_users)
        for post in rng.sample(range(150), num_upvotes):
            upvoters_by_post[post].add(user)
    pair_counts = spy_on(monkeypatch, similarity, "tiled_pairs", lambda df: df.count())
    assert_similar_posts_match_reference(spark, upvoters_by_post)
    assert pair_counts[0] <= non_prolific_pair_count


def test_candidate_count_is_bounded_when_users_upvote_every_post(spark, monkeypatch):
    prolific_user_ids = set(range(-3, 0))
    posts = range(900)
    upvoters_by_post = {
        post: {*prolific_user_ids, post % 10, 10 + post // 10 % 10} for post in posts
    }
    candidate_counts = spy_on(
        monkeypatch, similarity, "_candidates", lambda df: df.count()
    )
    assert_similar_posts_match_reference(spark, upvoters_by_post)
    assert candidate_counts[0] <= 25 * len(posts)


def assert_similar_posts_match_reference(spark, upvoters_by_post):
    expected = []
    for post, upvoters in upvoters_by_post.items():
        candidates = [
            (
                len(upvoters & other_upvoters) / len(upvoters | other_upvoters),
                other_post,
                len(upvoters & other_upvoters),
            )
            for other_post, other_upvoters in upvoters_by_post.items()
            if other_post != post and len(upvoters & other_upvoters) >= 2
        ]
        top_matches = enumerate(sorted(candidates, reverse=True)[:10], start=1)
        expected += [
            (post, rank, other_post, overlap, jaccard)
            for rank, (jaccard, other_post, overlap) in top_matches
        ]
    upvotes_df = create_dataframe(
        spark,
        "post_id long, user_id long",
        [(p, u) for p in upvoters_by_post for u in upvoters_by_post[p]],
    )
    assert row_multiset(find_similar_posts(upvotes_df, 10, 2)) == row_multiset(expected)
