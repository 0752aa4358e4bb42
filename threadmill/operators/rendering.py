"""Rendering text columns, with emoji from a lookup table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.markup import (
    extract_emoji_candidates,
    render_markdown,
    replace_emoji,
)

MAX_INLINE_BYTES = 64 * 1024


class EmojiDictionary:
    """A lookup table from ``code`` to ``emoji`` for rendering text columns.

    A table of at most ``max_inline_bytes`` is inlined in the plan as a literal, which avoids
    shuffling the text. A larger one is joined to the codes extracted from each text.
    """

    def __init__(
        self, emoji_codes: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        self._entries = emoji_codes.selectExpr(
            "concat(':', code, ':') AS code", "emoji"
        )
        size_bytes = self._entries.selectExpr(
            "sum(octet_length(code) + octet_length(emoji))"
        ).first()[0]
        self._inline = (
            dict(self._entries.collect())
            if (size_bytes or 0) <= max_inline_bytes
            else None
        )

    def attach(
        self, df: DataFrame, text_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``emoji``, a map covering the codes in ``text_col``. ``key_cols`` identify a text."""
        if self._inline is not None:
            literal_map = F.from_json(
                F.lit(json.dumps(self._inline)), "map<string, string>"
            )
            return df.withColumn("emoji", literal_map)
        codes = df.select(
            *key_cols,
            F.explode(extract_emoji_candidates(F.col(text_col))).alias("code"),
        )
        emoji_map = F.map_from_entries(F.collect_set(F.struct("code", "emoji")))
        matched_df = (
            codes.join(self._entries, "code")
            .groupBy(*key_cols)
            .agg(emoji_map.alias("emoji"))
        )
        return df.join(matched_df, list(key_cols), "left").select(*df.columns, "emoji")

    def render(
        self, df: DataFrame, text_col: str, html_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Render the Markdown in ``text_col`` into ``html_col``, then replace its emoji codes."""
        rendered_df = self.attach(
            df.withColumn(html_col, render_markdown(F.col(text_col))),
            html_col,
            key_cols,
        )
        return rendered_df.withColumn(
            html_col, replace_emoji(F.col(html_col), F.col("emoji"))
        ).drop("emoji")
