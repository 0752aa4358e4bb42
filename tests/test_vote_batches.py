"""Shuffle volume scales with the size of a vote batch, not with the number of stored votes."""

from __future__ import annotations

import pytest

from tests.helpers import row_multiset, create_dataframe, measure_shuffle, write_export
from threadmill import frames
from threadmill.jobs.votes import stage_tallied_votes
from threadmill.operators.constraints import (
    validate_foreign_keys,
    validate_foreign_keys_prefiltered,
)
from threadmill.operators.timeline import MAX_SEQ, MIN_SEQ
from threadmill.operators.votes import COUNTS, TALLIES, validate_votes
from threadmill.sources.changes import append, delete, upsert
from threadmill.sources.dataset import Dataset
from threadmill.sources.ranges import POST_PARTITIONING

STORED_VOTE_COUNT = 40_000


def rows_shuffled_per_batch(spark, stage, export, target):
    source = Dataset.open(spark, export)

    def measure_commit(condition):
        forum = source.continued_at(target)
        batch = source.table("vote_log").filter(condition)
        return measure_shuffle(spark, lambda: stage(forum, batch).commit())["rows"]

    return measure_commit("seq <= 15"), measure_commit("seq > 15")


def test_saturated_bloom_filter_preserves_rows_and_small_files_are_compacted(
    spark, awkward, target, monkeypatch
):
    def make_notes(start, end, note):
        return spark.range(start, end).selectExpr("id AS post_id", f"'{note}' AS note")

    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 1)
    forum = Dataset.open(spark, awkward).continued_at(target)
    forum = forum.commit(
        [append("notes", make_notes(0, 300, "old")).kept_in(POST_PARTITIONING)]
    )
    forum = forum.commit([upsert("notes", make_notes(280, 320, "new"), ["post_id"])])
    forum = forum.commit(
        [delete("notes", spark.range(20).selectExpr("int(id) AS post_id"))]
    )
    assert row_multiset(forum.table("notes")) == row_multiset(
        make_notes(20, 280, "old").union(make_notes(280, 320, "new"))
    )
    assert len(forum.table("notes").inputFiles()) == 1


@pytest.mark.parametrize("filter_words", [1, frames.MAX_BROADCAST_IDS])
def test_bloom_filter_false_positives_leave_unrelated_votes_unchanged(
    spark, tmp_path, target, monkeypatch, like_a_cluster, filter_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", filter_words)
    columns = ("user_id", "post_id", "vote_direction", "seq")
    unrelated_votes = [(user, 2, 1, 0) for user in range(40)]
    unrelated_votes += [
        (50, 2, None, None),
        (None, 2, 1, 0),
        (51, 2, -1, 0),
        (51, 2, -1, 0),
    ]
    stored_votes = [*unrelated_votes, *((user, 1, 1, 0) for user in range(10))]
    vote_events = [(user, 1, "-1", user + 1) for user in range(60)]
    export = write_export(
        tmp_path / "export",
        users=[{"id": id_} for id_ in range(60)],
        posts=[{"id": 1}, {"id": 2}],
        votes=[dict(zip(columns, vote)) for vote in stored_votes],
        vote_log=[dict(zip(columns, vote)) for vote in vote_events],
    )
    source = Dataset.open(spark, export)
    forum = source.continued_at(target)
    for condition in ("seq < 0", "seq % 2 = 0", "seq % 2 = 1"):
        forum = stage_tallied_votes(
            forum, source.table("vote_log").filter(condition)
        ).commit()
    upserted_votes = [(user, 1, -1, user + 1) for user in range(60)]
    assert row_multiset(forum.votes.select(*columns)) == row_multiset(
        [*unrelated_votes, *upserted_votes]
    )
    tallies = forum.table(TALLIES).select("post_id", *COUNTS)
    assert row_multiset(tallies) == row_multiset([(1, -60, 0, 60), (2, 39, 41, 2)])
    assert row_multiset(forum.table("tally_changes")) == row_multiset(
        [(1, -25, -60, 0, 60, 30)]
    )


def test_vote_validation_shuffles_batch_once(spark, like_a_cluster):
    num_votes, ids = 20_000, spark.range(100)
    vote_log = spark.range(num_votes).selectExpr(
        "id AS seq",
        "CASE id WHEN 1 THEN 100 WHEN 2 THEN NULL ELSE id % 100 END AS user_id",
        "CASE id WHEN 3 THEN 100 WHEN 4 THEN NULL ELSE id % 97 END AS post_id",
        "'1' AS vote_direction",
    )
    validated = []
    metrics = measure_shuffle(
        spark, lambda: validated.extend(validate_votes(vote_log, ids, ids).collect())
    )
    assert metrics["rows"] < 1.1 * num_votes
    assert sorted(row.seq for row in validated) == list(range(num_votes))
    assert {row.seq: row.reason for row in validated if row.reason} == {
        1: "unknown_parent",
        2: "missing_value",
        3: "unknown_parent",
        4: "missing_value",
    }


@pytest.mark.parametrize("filter_words", [1, frames.MAX_BROADCAST_IDS])
def test_prefilter_preserves_validation_results(
    spark, monkeypatch, like_a_cluster, filter_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", filter_words)
    df = spark.range(600).selectExpr(
        "id AS seq", "int(id % 59) AS user_id", "nullif(id % 61, 0) AS post_id"
    )
    lifetimes = [(id_, MIN_SEQ, MAX_SEQ) for id_ in range(30)]
    lifetimes += [(30, 200, MAX_SEQ), (31, MIN_SEQ, 400), (32, 200, 400)]
    parents = {
        "post_id": create_dataframe(
            spark, "id long, born_seq long, died_seq long", lifetimes
        ),
        "user_id": create_dataframe(
            spark, "id long", [(id_,) for id_ in (*range(30), 7, None, 2**40)]
        ),
    }
    assert row_multiset(validate_foreign_keys_prefiltered(df, parents)) == row_multiset(
        validate_foreign_keys(df, parents)
    )
