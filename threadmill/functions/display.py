"""Formatting of the links and labels displayed with posts and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.markup import escape_html
from threadmill.functions.times import whole_seconds


def post_link(post_id: Column) -> Column:
    return F.concat(F.lit("/post/"), post_id.cast("string"))


def user_link(username: Column) -> Column:
    return F.concat(F.lit("/u/"), username)


def community_link(name: Column) -> Column:
    return F.concat(F.lit("/r/"), name)


def score_line(score: Column, upvotes: Column, downvotes: Column) -> Column:
    parts = (
        F.lit("Score:"),
        score,
        F.lit("Upvotes:"),
        upvotes,
        F.lit("Downvotes:"),
        downvotes,
    )
    return F.concat_ws(" ", *parts)


def byline(username: Column, created_at: Column) -> Column:
    """Format the author and creation time as an HTML-safe byline."""
    timestamp = whole_seconds(created_at).cast("string")
    return F.concat(
        F.lit("submitted by "), escape_html(username), F.lit(" on "), timestamp
    )
