"""Tests that models outperform simple baselines on held-out data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tests.helpers import row_multiset, create_dataframe, run_sql, write_export
from threadmill.models.audiences import cluster_users
from threadmill.models.recommendations import recommend, recommend_posts
from threadmill.models.titles import suggest_community
from threadmill.models.vote_direction import predict_vote_direction
from threadmill.sql import expand_subqueries

UPVOTES_SQL = expand_subqueries(
    """SELECT v.user_id, post_id, community_id FROM votes v JOIN {{post_views}} p ON p.id = post_id
       WHERE vote_direction = 1 AND v.user_id IN (SELECT id FROM users) ORDER BY seq, post_id"""
)


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.01")


def get_regular_voter_upvotes(source) -> dict[int, list[tuple[int, int]]]:
    """Return the ordered (post, community) upvotes of each user with at least five upvotes."""
    upvotes_by_user = defaultdict(list)
    for user, *upvote in run_sql(source, UPVOTES_SQL):
        upvotes_by_user[user].append(upvote)
    return {
        user: upvotes for user, upvotes in upvotes_by_user.items() if len(upvotes) >= 5
    }


def evaluate_recommendations(spark, source, feed_size):
    """Validate each feed and return hit counts for the model and the popularity baseline."""
    held_out = {
        user: upvotes[-1][0]
        for user, upvotes in get_regular_voter_upvotes(source).items()
    }
    train_pairs = set(run_sql(source, "SELECT user_id, post_id FROM votes")) - set(
        held_out.items()
    )
    upvote_counts = Counter(
        post
        for user, post, _ in run_sql(source, UPVOTES_SQL)
        if (user, post) in train_pairs
    )
    visible_posts = [
        id_
        for (id_,) in run_sql(
            source, expand_subqueries("SELECT id FROM {{post_views}}")
        )
    ]
    posts_by_popularity = sorted(
        visible_posts, key=lambda post: (upvote_counts[post], post), reverse=True
    )

    feeds = defaultdict(list)
    for row in sorted(recommend_posts(spark, source, feed_size).collect()):
        feeds[row.user_id].append(row)
    assert feeds.keys() == held_out.keys()
    hits = baseline_hits = 0
    for user, rows in feeds.items():
        candidates = [
            post for post in posts_by_popularity if (user, post) not in train_pairs
        ]
        _, ranks, posts, scores = map(list, zip(*rows))
        assert ranks == list(range(1, min(feed_size, len(candidates)) + 1))
        assert len(set(posts) & set(candidates)) == len(posts)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += held_out[user] in posts
        baseline_hits += held_out[user] in islice(candidates, feed_size)
    return hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, source):
    hits, baseline_hits = evaluate_recommendations(spark, source, 10)
    assert hits >= 1.25 * baseline_hits


def test_recommendations_fill_feed_unless_candidates_are_exhausted(spark, awkward):
    evaluate_recommendations(spark, awkward, 30)


def test_recommendations_do_not_leak_held_out_votes(spark, tmp_path):
    def build_feeds(held_out_post):
        upvotes = [
            (user, (user + offset) % 9, offset)
            for user in range(6)
            for offset in range(4)
        ]
        upvotes += [(user, held_out_post, 99) for user in range(6)]
        source = write_export(
            tmp_path / str(held_out_post),
            users=[{"id": user} for user in range(6)],
            communities=[{"id": 0}, {"id": 1}],
            posts=[
                {"id": post, "user_id": 0, "community_id": post % 2}
                for post in range(11)
            ],
            votes=[
                dict(user_id=u, post_id=p, seq=seq, vote_direction=1)
                for u, p, seq in upvotes
            ],
        )
        return row_multiset(recommend_posts(spark, source))

    assert build_feeds(9) == build_feeds(10) != row_multiset([])


def test_candidate_pruning_matches_brute_force_top_scores(spark):
    rng = np.random.default_rng(8)
    post_communities = rng.integers(5, size=120)
    has_voted = rng.random((40, 120)) < rng.random(120) * rng.random((40, 1))
    has_voted[:, 0] = True
    direction = has_voted * rng.choice([1, 1, -1], size=has_voted.shape)
    upvote_matrix = (direction == 1).astype(int)
    upvote_counts = (direction == 1).sum(axis=0)
    same_community = (post_communities[:, None] == post_communities).astype(int)
    affinity = (
        upvote_matrix @ same_community / np.maximum(upvote_counts @ same_community, 1)
        + 3 / upvote_counts.sum()
    )
    expected_scores = -np.sort(-np.where(has_voted, -1, affinity * upvote_counts))[
        :, :10
    ]

    votes = [
        (user, post, direction[user, post]) for user, post in np.argwhere(has_voted)
    ]
    feeds_df = recommend(
        create_dataframe(
            spark, "user_id long, post_id long, vote_direction long", votes
        ),
        create_dataframe(
            spark, "post_id long, community_id long", enumerate(post_communities)
        ),
        spark.range(40),
        10,
    )
    assert [row.score for row in sorted(feeds_df.collect())] == pytest.approx(
        expected_scores.ravel()
    )


def test_suggestions_outperform_majority_class_baseline(spark, source):
    has_label = "community_id IN (SELECT id FROM communities)"
    ((majority_class,),) = run_sql(
        source, "SELECT mode(community_id) FROM posts WHERE id % 5 <> 0"
    )
    expected_sql = f"""SELECT id, if({has_label}, community_id, NULL) FROM posts
                   WHERE id % 5 = 0 OR ({has_label}) IS NOT TRUE"""
    rows = suggest_community(spark, source).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        run_sql(source, expected_sql)
    )
    assert all(0 < row.confidence <= 1 for row in rows)
    labelled_rows = [row for row in rows if row.actual_community_id is not None]
    accuracy = np.mean(
        [row.suggested_community_id == row.actual_community_id for row in labelled_rows]
    )
    assert (
        accuracy
        >= np.mean([row.actual_community_id == majority_class for row in labelled_rows])
        + 0.1
    )


def test_suggestions_ignore_held_out_labels_and_handle_edge_case_titles(
    spark, tmp_path
):
    train_posts = {
        1: ("cat fur", 1),
        2: ("Cat!", 1),
        3: ("dog", 2),
        4: ("a b", 2),
        6: ("c d e", 2),
    }
    inference_posts = {
        5: ("CAT fur", 2),
        10: ("CAT fur", 3),
        15: (None, 1),
        16: ("", None),
        17: ("new", 99),
    }
    posts = [
        {"id": i, "title": t, "community_id": c}
        for i, (t, c) in {**train_posts, **inference_posts}.items()
    ]
    source = write_export(
        tmp_path, posts=posts, communities=[{"id": id_} for id_ in (1, 2, 3)]
    )
    rows = sorted(suggest_community(spark, source).collect())
    suggestions = {row.post_id: row.suggested_community_id for row in rows}
    assert suggestions == {5: 1, 10: 1, 15: 2, 16: 2, 17: 2}
    # "cat" and "fur" are each three times as frequent in community 1 as they are site-wide.
    odds = 2 / 5 * (1 + 3 * 3 / 7) ** 2
    assert [row.confidence for row in rows] == pytest.approx(
        [odds / (odds + 0.6)] * 2 + [0.6] * 3
    )


def test_vote_predictions_meet_auc_and_calibration_thresholds(spark, source):
    rows = predict_vote_direction(spark, source).collect()
    held_out_sql = """SELECT user_id, post_id, vote_direction FROM votes
                  WHERE abs(vote_direction) = 1 AND (user_id + post_id) % 5 = 0"""
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        run_sql(source, held_out_sql)
    )
    probabilities = np.array([row.upvote_probability for row in rows])
    is_upvote = np.array([row.actual_direction == 1 for row in rows])
    roc_auc = (
        np.sign(probabilities[is_upvote, None] - probabilities[~is_upvote]).mean() + 1
    ) / 2
    assert roc_auc >= 0.68
    assert probabilities.mean() == pytest.approx(is_upvote.mean(), abs=0.03)


def test_vote_predictions_do_not_leak_held_out_directions(
    spark, awkward, awkward_rows, tmp_path
):
    def flip_if_held_out(vote):
        if (vote["user_id"] + vote["post_id"]) % 5 or vote["vote_direction"] is None:
            return vote
        return {**vote, "vote_direction": -vote["vote_direction"]}

    flipped_source = write_export(
        tmp_path, votes=list(map(flip_if_held_out, awkward_rows["votes"]))
    )
    before, after = (
        row_multiset(predict_vote_direction(spark, source).drop("actual_direction"))
        for source in (awkward, flipped_source)
    )
    assert before and before == after


def test_user_clusters_are_compact_with_correct_centroid_distances(spark, source):
    upvotes_by_user = get_regular_voter_upvotes(source)
    rows = cluster_users(spark, source).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (user, len(upvotes)) for user, upvotes in upvotes_by_user.items()
    )

    upvoted_communities = [
        [community for _, community in upvotes_by_user[row.user_id]] for row in rows
    ]
    num_features = max(map(max, upvoted_communities)) + 1
    profiles = np.array(
        [
            np.bincount(ids, minlength=num_features) / len(ids)
            for ids in upvoted_communities
        ]
    )
    cluster_ids, assignments = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            profiles[assignments == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= set(range(12))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    source = write_export(
        tmp_path,
        users=[{"id": user} for user in range(20)],
        communities=[{"id": 0}, {"id": 1}],
        posts=[
            {"id": post, "user_id": 0, "community_id": post % 2} for post in range(10)
        ],
        votes=[
            {"user_id": user, "post_id": post, "vote_direction": 1}
            for user in range(20)
            for post in range(user % 2, 10, 2)
        ],
    )
    rows = cluster_users(spark, source).collect()
    assert len({(row.user_id % 2, row.cluster_id) for row in rows}) == 2
    assert [row.distance for row in rows] == [0] * 20
