"""Tests for parsing query-specific command-line arguments."""

from __future__ import annotations

import pytest
from threadmill.cli import build_parser, main


def test_parses_post_ids():
    options = build_parser().parse_args(
        ["post_page_by_id", "in", "--post-ids", "4", "2"]
    )
    assert options.post_ids == [4, 2]


def test_parses_streaming_input_options():
    options = build_parser().parse_args(
        ["stream_votes", "in", "--inbox", "box", "--complete"]
    )
    expected = {
        "query": "stream_votes",
        "source": "in",
        "inbox": "box",
        "complete": True,
    }
    assert vars(options) == expected


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_query", "in"],
        ["land_request_files", "in"],
        ["stream_votes", "in", "--complete"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
