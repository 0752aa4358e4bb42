"""Tests for the output tables of the single-purpose jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    assert_matches_sql,
    assert_same_tables,
    row_multiset,
    create_dataframe,
)
from tests.one_by_one import ReferenceSite, try_action
from threadmill.frames import empty_dataframe
from threadmill.jobs.deletions import delete_cascade, delete_users
from threadmill.jobs.journal import REQUESTS, SESSION_LOG
from threadmill.jobs.requests import (
    filter_authenticated,
    post_requests,
    signup_requests,
)
from threadmill.jobs.sessions import insert_sessions
from threadmill.jobs.votes import upsert_votes, build_vote_upsert
from threadmill.operators.votes import merge_votes
from threadmill.schema import POSTS, SESSIONS, USERS, VOTES
from threadmill.sources.changes import apply_changes, assign_steps
from threadmill.sources.dataset import Dataset


@pytest.mark.parametrize(
    ("run", "table", "journal"),
    [
        (signup_requests, USERS, REQUESTS),
        (post_requests, POSTS, REQUESTS),
        (insert_sessions, SESSIONS, SESSION_LOG),
    ],
    ids=["users", "posts", "sessions"],
)
def test_every_row_is_inserted_or_quarantined(
    spark, awkward, target, run, table, journal
):
    report = [row.asDict() for row in run(spark, awkward, target).collect()]
    inserted = [
        [
            {**row, "updated_at": row.get("created_at")}[column]
            for column in table.columns
        ]
        for row in report
        if row["outcome"] == "accepted"
    ]
    rejected = [
        (row["seq"], row["outcome"]) for row in report if row["outcome"] != "accepted"
    ]
    before = Dataset.open(spark, awkward)
    after = Dataset.open(spark, target)
    assert row_multiset(after.table(table.name)) == row_multiset(
        before.table(table.name)
    ) + row_multiset(inserted)
    assert row_multiset(
        after.table(journal.quarantine_table).select("seq", "reason")
    ) == row_multiset(rejected)


def test_batch_deletions_match_sequential_reference(
    spark, awkward, awkward_rows, target
):
    reference = ReferenceSite(awkward_rows)
    for deletion in awkward_rows["deletions"]:
        try_action(reference.delete, deletion)
    delete_cascade(spark, awkward, target)
    delete_users(spark, awkward, target)
    assert_same_tables(Dataset.open(spark, target), reference)


def test_allowed_and_refused_requests_are_written_to_separate_tables(
    spark, awkward, target
):
    report = filter_authenticated(spark, awkward, target)
    output = Dataset.open(spark, target)
    for table, comparison in (("allowed_requests", "="), ("refused_requests", "!=")):
        expected = report.filter(f"outcome {comparison} 'allowed'")
        assert row_multiset(output.table(table).select("seq")) == row_multiset(
            expected.select("seq")
        )


def test_vote_upsert_matches_sql_without_broadcast_joins(
    spark, awkward, like_a_cluster
):
    assert_matches_sql(upsert_votes(spark, awkward), awkward, "upsert_votes")


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 30), max_size=20), min_size=2, max_size=2))
def test_vote_merge_is_invariant_to_order_duplicates_and_batching(spark, batches):
    def merge_batches(batches):
        votes = empty_dataframe(spark, VOTES.schema)
        for seqs in batches:
            rows = [
                (
                    seq,
                    datetime(2024, 7, 1) + timedelta(seconds=seq % 7),
                    1,
                    seq % 4,
                    seq % 3 - 1,
                )
                for seq in seqs
            ]
            schema = (
                "seq long, ts timestamp_ntz, user_id long, post_id long, direction byte"
            )
            change = build_vote_upsert(
                merge_votes(votes, create_dataframe(spark, schema, rows))
            )
            votes = apply_changes(votes, assign_steps([change]))
        return row_multiset(votes)

    assert merge_batches(batches) == merge_batches([sorted(set().union(*batches))])
