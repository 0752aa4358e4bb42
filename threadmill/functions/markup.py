"""Rendering of user-submitted text as safe HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ampersand must come first to avoid double-escaping entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_CODE_SPAN = r"`([^`\n]+)`"
# Applied in order. Each rule is (required substring, regex pattern, HTML replacement).
_INLINE_RULES = (
    ("**", r"\*\*([^*\n]+)\*\*", "<strong>$1</strong>"),
    ("*", r"\*([^*\n]+)\*", "<em>$1</em>"),
    ("~~", r"~~([^~\n]+)~~", "<del>$1</del>"),
    ("](", r"\[([^\[\]\n]+)\]\((https?://[^ \n<()]*)\)", '<a href="$2">$1</a>'),
)
# The lookbehind allows one match attempt per whitespace run, keeping matching time linear.
_PARAGRAPH_BREAK = r"(?<![ \n])[ \n]*\n\n[ \n]*"

_EMOJI_CODE = r":[A-Za-z0-9_+-]+:"


def escape_html(text: Column) -> Column:
    """Escape the characters that are special in HTML text and attributes."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def render_markdown(text: Column) -> Column:
    """Render paragraphs, code spans, bold, emphasis, strikethrough and web links as HTML.

    The input is escaped first, so the output contains only tags generated here. Inline rules
    never span lines, so they can all be applied before paragraph tags are added.
    """
    trimmed = F.btrim(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit(" \n"))
    # Escaped text contains no double quotes, so they can safely delimit code spans.
    delimited = F.regexp_replace(escape_html(trimmed), _CODE_SPAN, '"<code>$1</code>"')
    inline_html = F.array_join(
        F.transform(F.split(delimited, '"'), _render_segment), ""
    )
    with_breaks = F.regexp_replace(inline_html, _PARAGRAPH_BREAK, "</p>\n<p>")
    paragraphs = F.when(trimmed.contains("\n\n"), with_breaks).otherwise(inline_html)
    return F.when(trimmed == "", "").otherwise(
        F.concat(F.lit("<p>"), paragraphs, F.lit("</p>\n"))
    )


def _render_segment(stretch: Column) -> Column:
    rendered = stretch
    for marker, pattern, html in _INLINE_RULES:
        replaced = F.regexp_replace(rendered, pattern, html)
        rendered = F.when(stretch.contains(marker), replaced).otherwise(rendered)
    return F.when(stretch.startswith("<code>"), stretch).otherwise(rendered)


def extract_emoji_candidates(text: Column) -> Column:
    """Extract all non-overlapping ``:code:`` shortcodes from ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(_EMOJI_CODE), 0)


def replace_emoji(text: Column, emoji_map: Column) -> Column:
    """Replace each shortcode found in ``emoji_map`` with its mapped value."""
    tokens = F.regexp_extract_all(text, F.lit(f"{_EMOJI_CODE}|:?[^:]*"), 0)

    def replace_token(token: Column) -> Column:
        return F.coalesce(
            F.when(token.endswith(":"), F.try_element_at(emoji_map, token)), token
        )

    return F.when(
        text.contains(":"), F.array_join(F.transform(tokens, replace_token), "")
    ).otherwise(text)


def count_emoji(text: Column, emoji_map: Column) -> Column:
    """Return the number of shortcodes ``replace_emoji`` would replace, or 0 for null text."""
    matches = F.filter(
        extract_emoji_candidates(text),
        lambda code: F.try_element_at(emoji_map, code).isNotNull(),
    )
    return F.when(text.contains(":"), F.array_size(matches)).otherwise(0)
