"""Streaming results match batch results despite late files, duplicates, log lag and restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    measure_rows_read,
    write_export,
    write_table,
)
from tests.one_by_one import deduplicate_and_sort
from threadmill.jobs.publishing import (
    publish_thread_pages,
)
from threadmill.sources.dataset import Dataset
from threadmill.streaming import Arrivals
from threadmill.streaming.content import (
    stream_deletions,
    stream_signups,
    stream_threads,
)
from threadmill.streaming.runner import RowsHeldBack
from threadmill.streaming.sessions import (
    ATTRIBUTED_REQUESTS,
    stream_attribute_requests,
    stream_sessions,
)
from threadmill.streaming.traffic import stream_route_load
from threadmill.streaming.trending import stream_trending_posts
from threadmill.streaming.votes import stream_votes


class Inbox:
    """Writes input files one at a time, with increasing modification times."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.clock = int(time.time()) - 1000

    def deliver(self, log: str, rows: list[dict]) -> None:
        self.clock += 1
        file = self.folder / log / f"{self.clock}.parquet"
        write_table(file, log, rows)
        os.utime(file, (self.clock, self.clock))

    def arrivals(self, complete: bool = False) -> Arrivals:
        return Arrivals(str(self.folder), files_per_batch=1, complete=complete)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


def assert_no_stored_passwords(target: str) -> None:
    for file in filter(Path.is_file, Path(target).rglob("*")):
        content = (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "made-up-secret" not in str(content), file


def run_until_crash(monkeypatch, run_stream, after_commit: bool) -> None:
    """Inject a failure just before or just after a stream commits its next micro-batch."""
    original_commit = Dataset.commit

    def failing_commit(forum, *changes, **kwargs):
        if after_commit:
            original_commit(forum, *changes, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Dataset, "commit", failing_commit)
        run_stream()


@pytest.mark.parametrize(
    ("stream", "log"),
    [
        (stream_signups, "request_log"),
        (stream_sessions, "session_log"),
        (stream_route_load, "request_log"),
    ],
)
def test_restart_ignores_redelivered_rows(
    spark, awkward, awkward_rows, target, inbox, stream, log
):
    rows = deduplicate_and_sort(awkward_rows[log])
    inbox.deliver(log, rows[: len(rows) // 2])
    stream(spark, awkward, target, inbox.arrivals())
    inbox.deliver(log, rows)
    assert_matches_sql(
        stream(spark, awkward, target, inbox.arrivals()), awkward, stream.__name__
    )


def test_redelivered_comments_are_deduplicated(
    spark, awkward, awkward_rows, target, inbox
):
    inbox.deliver("post_comments", awkward_rows["post_comments"][:50] * 2)
    inbox.deliver("post_comments", awkward_rows["post_comments"])
    threads = stream_threads(spark, awkward, target, inbox.arrivals())
    assert_matches_sql(threads, awkward, "stream_threads")


def test_requests_are_buffered_while_session_log_lags(
    spark, awkward, awkward_rows, target, inbox
):
    requests = deduplicate_and_sort(awkward_rows["request_log"])
    logins = deduplicate_and_sort(awkward_rows["session_log"])

    def read_attributed_seqs():
        return row_multiset(
            Dataset.open(spark, target).table(ATTRIBUTED_REQUESTS).select("seq")
        )

    for batch in (requests[:-2], requests[-2:-1], requests[-1:]):
        inbox.deliver("request_log", batch)
    inbox.deliver("session_log", logins[:100])
    inbox.deliver("session_log", logins[90:])
    with pytest.warns(RowsHeldBack, match="rows of request_log"):
        stream_attribute_requests(spark, awkward, target, inbox.arrivals())
    ready_seqs = [(row["seq"],) for row in requests if row["seq"] <= logins[-1]["seq"]]
    assert len(ready_seqs) < len(requests)
    assert read_attributed_seqs() == row_multiset(ready_seqs)
    backlog = (
        "request_log",
        len(requests) - len(ready_seqs),
        requests[len(ready_seqs)]["seq"],
    )
    assert row_multiset(
        Dataset.open(spark, target).table("attribution_backlog")
    ) == row_multiset([backlog])
    assert_no_stored_passwords(target)

    result = stream_attribute_requests(
        spark, awkward, target, inbox.arrivals(complete=True)
    )
    assert_matches_sql(result, awkward, "stream_attribute_requests")
    assert read_attributed_seqs() == row_multiset((row["seq"],) for row in requests)


def test_request_batch_is_read_four_times(spark, tmp_path, target, inbox):
    num_requests = 20_000
    export = write_export(tmp_path / "export", users=[{"id": 1}])
    # The token is a dummy test value.
    request = {"method": "GET", "path": "/", "cookie": "SESSION=t"}
    inbox.deliver(
        "request_log", [{"seq": seq, **request} for seq in range(1, num_requests + 1)]
    )
    inbox.deliver(
        "session_log", [{"seq": 10, "kind": "login", "token": "t", "user_id": 1}]
    )
    with pytest.warns(RowsHeldBack):
        rows_read = measure_rows_read(
            spark,
            lambda: stream_attribute_requests(spark, export, target, inbox.arrivals()),
        )
    # Nearly all requests remain pending, so counting the backlog adds one more scan.
    assert num_requests <= rows_read < 5.5 * num_requests
    backlog = Dataset.open(spark, target).table("attribution_backlog")
    assert row_multiset(backlog) == row_multiset(
        [("request_log", num_requests - 10, 11)]
    )


def test_edge_case_requests_are_attributed_exactly_once(spark, tmp_path, target, inbox):
    # The tokens are dummy test values.
    sessions = [{"id": 1, "user_id": 1, "token": "a"}, {"id": 2, "user_id": 1}]
    export = write_export(
        tmp_path / "export", users=[{"id": 1}, {"id": 2}], sessions=sessions
    )
    cookies = {
        1: "SESSION=a",
        2: None,
        3: "SESSION=",
        5: "SESSION=b",
        7: "SESSION=%",
        9: "",
    }
    requests = [{"seq": seq, "cookie": cookie} for seq, cookie in cookies.items()]
    logins = [
        {"seq": 4, "kind": "login", "token": "b"},
        {"seq": 6, "kind": "login", "token": "%", "user_id": 2},
        {"seq": 8, "kind": "login", "user_id": 2},
    ]
    for rows in (requests[:3] * 2, [], requests):
        inbox.deliver("request_log", rows)
    for rows in (logins * 2, [], logins):
        inbox.deliver("session_log", rows)
    traffic = stream_attribute_requests(
        spark, export, target, inbox.arrivals(complete=True)
    )
    assert row_multiset(traffic) == row_multiset(
        [(1, 1, 0, 1, 1, None), (2, 1, 0, 7, 7, None)]
    )
    attributed = (
        Dataset.open(spark, target).table(ATTRIBUTED_REQUESTS).select("seq", "user_id")
    )
    assert row_multiset(attributed) == row_multiset(
        [(1, 1), (2, None), (3, None), (5, None), (7, 2), (9, None)]
    )


def test_empty_inbox_produces_empty_tables(spark, awkward, target, inbox):
    (inbox.folder / "post_comments").mkdir(parents=True)
    assert stream_threads(spark, awkward, target, inbox.arrivals()).isEmpty()
