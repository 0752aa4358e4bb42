"""Tests that site operators avoid unnecessary shuffling and parsing of text."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, create_dataframe
from threadmill.forum import Forum
from threadmill.operators.names import with_name_owner
from threadmill.operators.pages import thread_pages
from threadmill.operators.rendering import EmojiDictionary
from threadmill.operators.requests import decode, redact_secrets
from threadmill.operators.votes import tally_votes
from threadmill.schema import TABLES
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_thread_pages_do_not_shuffle_rendered_titles(spark, awkward, capsys):
    dataset = Dataset.open(spark, awkward)
    tables = {name: dataset.table(name) for name in TABLES}
    forum = Forum({**tables, "communities": F.broadcast(dataset.communities)})
    emoji = EmojiDictionary(dataset.table("emoji_codes"))
    thread_pages(forum, tally_votes(forum.votes), emoji, 25).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "title_html" in columns for columns in shuffle_inputs
    )


def test_names_are_normalized_before_sort(spark, awkward, capsys):
    names_df = create_dataframe(spark, "name string", [("Ann",), ("bo",)])
    with_name_owner(
        names_df, "name", Dataset.open(spark, awkward).users, "username"
    ).explain("formatted")
    sort_nodes = re.findall(r"\) Sort\nInput.*\nArguments.*", capsys.readouterr().out)
    assert sort_nodes and not any("translate" in node for node in sort_nodes)


def test_redaction_rewrites_only_potentially_sensitive_bodies(spark):
    # All bodies are synthetic test data, including the passwords and malformed escapes.
    safe_bodies = [
        "postId=7&voteDirection=%2b1",
        "text=" + "a%20" * 20_000,
        "title=a=b&title=c&",
        "",
    ]
    suspect_bodies = [
        "username=ann&password=made-up-secret",
        "text=hi&password=made-up-secret",
        "text=hi\n&pass%77ord=made-up-secret&url=x",
        "text=hi%password=made-up-secret",
        "context=made-up-secret",
        "text=hi&made-up-secret",
        None,
    ]
    rows = [(seq, None, body) for seq, body in enumerate(safe_bodies + suspect_bodies)]
    requests_df = create_dataframe(spark, "seq long, cookie string, body string", rows)
    redacted_df = redact_secrets(requests_df)
    redacted_bodies = [row.body for row in redacted_df.orderBy("seq").collect()]
    assert redacted_bodies[: len(safe_bodies)] == safe_bodies
    assert not any("made-up-secret" in body for body in redacted_bodies)
    assert row_multiset(decode(redacted_df)) == row_multiset(decode(requests_df))
