"""Tests that batch replay reaches the same state as the row-by-row reference implementation."""

from __future__ import annotations

from tests.helpers import (
    assert_same_tables,
    row_multiset,
    read_export,
    spy_on,
    write_export,
)
from tests.one_by_one import (
    ReferenceSite,
    apply_change_logs,
    try_action,
    deduplicate_and_sort,
    serve_requests,
    parse_session_token,
)
from threadmill.jobs.change_logs import replay_change_logs
from threadmill.jobs.journal import REQUESTS
from threadmill.jobs.requests import logout_requests, replay_request_log
from threadmill.operators import change_logs
from threadmill.schema import TABLES
from threadmill.sources.dataset import Dataset


def test_sample_request_replay_matches_reference(spark, data_dir, target):
    source = data_dir / "sf0.001"
    reference_site, expected_outcomes = serve_requests(read_export(source))
    result_df = replay_request_log(spark, str(source), target)
    assert row_multiset(result_df) == row_multiset(
        (*row, outcome == "accepted", id_) for *row, outcome, id_ in expected_outcomes
    )
    forum = Dataset.open(spark, target)
    assert set(TABLES) <= set(forum.own_tables)
    assert_same_tables(forum, reference_site)


def test_incremental_replay_applies_requests_exactly_once(
    spark, awkward, awkward_rows, first_half, target
):
    reference_site, expected_outcomes = serve_requests(awkward_rows)
    replay_request_log(spark, first_half, target)
    replay_request_log(spark, awkward, target)
    forum = Dataset.open(spark, target)
    assert row_multiset(
        REQUESTS.outcomes(forum).select("seq", "path", "outcome", "id")
    ) == row_multiset(expected_outcomes)
    assert len({outcome for _, _, outcome, _ in expected_outcomes}) == 11
    assert_same_tables(forum, reference_site)
    for table in forum.own_tables:
        assert "made-up-secret" not in str(forum.table(table).collect())


def test_reused_username_does_not_reprocess_other_usernames(
    spark, tmp_path, monkeypatch
):
    reuse_cycles = range(4)
    usernames = [
        name
        for cycle in reuse_cycles
        for name in ("Ann", *(f"{cycle}/{n}" for n in range(49)))
    ]
    source = write_export(
        tmp_path,
        submissions=[
            dict(seq=2 * n, kind="user", username=name)
            for n, name in enumerate(usernames)
        ],
        deletions=[
            dict(seq=100 * cycle + 51, kind="user", user_id=50 * cycle + 1)
            for cycle in reuse_cycles
        ],
    )
    row_counts = spy_on(monkeypatch, change_logs, "assign_ids", lambda df: df.count())
    assert row_multiset(replay_change_logs(spark, source)) == row_multiset(
        apply_change_logs(read_export(source))[1]
    )
    assert [count for count in row_counts if count > len(reuse_cycles)] == [
        len(usernames)
    ] * 2


def test_reused_token_does_not_reprocess_other_tokens(spark, tmp_path, monkeypatch):
    users = (1, 2, 3)
    logins = [
        dict(
            seq=100 * user + n,
            kind="login",
            token=f"{user}/{n}" if n else "t",
            user_id=user,
        )
        for user in users
        for n in range(40)
    ]
    source = write_export(
        tmp_path,
        submissions=[
            dict(seq=user, kind="user", username=f"u{user}") for user in users
        ],
        session_log=logins,
        deletions=[
            dict(seq=100 * user + 50, kind="user", user_id=user) for user in users
        ],
    )
    row_counts = spy_on(
        monkeypatch, change_logs, "settle_claims", lambda df: df.count()
    )
    assert row_multiset(replay_change_logs(spark, source)) == row_multiset(
        apply_change_logs(read_export(source))[1]
    )
    assert sum(count >= len(logins) for count in row_counts) == 1


def test_logouts_end_only_active_sessions_of_known_users(
    spark, awkward, awkward_rows, target
):
    reference_site = ReferenceSite(awkward_rows)
    expected_outcomes = []
    requests = awkward_rows["request_log"]
    logouts = [
        row for row in requests if (row["method"], row["path"]) == ("GET", "/logout")
    ]
    logins = [row for row in awkward_rows["session_log"] if row["kind"] == "login"]
    for row in sorted(
        deduplicate_and_sort(logouts) + deduplicate_and_sort(logins),
        key=lambda row: row["seq"],
    ):
        if "kind" in row:
            try_action(reference_site.log_in_or_out, row)
        else:
            outcome, user_id = try_action(reference_site.log_out, row)
            outcome = outcome.replace("accepted", "ended")
            expected_outcomes.append(
                (row["seq"], parse_session_token(row["cookie"]), outcome, user_id)
            )
    for _ in range(2):
        assert row_multiset(logout_requests(spark, awkward, target)) == row_multiset(
            expected_outcomes
        )
        assert row_multiset(Dataset.open(spark, target).sessions) == row_multiset(
            reference_site.rows("sessions")
        )
