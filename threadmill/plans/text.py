"""Rendering and HTML escaping of user-generated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import union_all
from threadmill.functions import markup
from threadmill.operators.rendering import EmojiDictionary
from threadmill.sources.dataset import Dataset

_KEY = ("source", "id")


def _union_texts(**sources: tuple[DataFrame, str]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{source}' AS source", "id", f"{column} AS text")
        for source, (df, column) in sources.items()
    )


def _get_titles_and_comments(forum: Forum) -> DataFrame:
    return _union_texts(post=(forum.posts, "title"), comment=(forum.comments, "text"))


def render_markup(spark: SparkSession, source: str) -> DataFrame:
    """Render every title and comment from a fixed Markdown subset to safe HTML."""
    texts = _get_titles_and_comments(Dataset.open(spark, source))
    return texts.select(*_KEY, markup.render_markdown(F.col("text")).alias("html"))


def expand_emoji(spark: SparkSession, source: str) -> DataFrame:
    """Replace known ``:code:`` emoji in every title and comment, and count the replacements."""
    forum = Dataset.open(spark, source)
    dictionary = EmojiDictionary(forum.table("emoji_codes"))
    text, emoji = F.col("text"), F.col("emoji")
    return dictionary.attach(_get_titles_and_comments(forum), "text", _KEY).select(
        *_KEY,
        markup.replace_emoji(text, emoji).alias("expanded"),
        markup.count_emoji(text, emoji).alias("replaced_count"),
    )


def escape_html(spark: SparkSession, source: str) -> DataFrame:
    """HTML-escape the usernames, community names and URLs displayed on pages."""
    forum = Dataset.open(spark, source)
    texts = _union_texts(
        username=(forum.users, "username"),
        community_name=(forum.communities, "name"),
        url=(forum.posts, "url"),
    )
    return texts.select(*_KEY, markup.escape_html(F.col("text")).alias("escaped"))
