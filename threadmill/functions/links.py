"""URL normalization for comparing post links. Non-HTTP(S) input normalizes to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.values import ascii_lower

_SCHEME = r"\A(?i:https?)://"


def is_web_link(url: Column) -> Column:
    return F.ltrim(url).rlike(_SCHEME)


def canonical_link(url: Column) -> Column:
    """Lowercase the scheme and host of ``url``, and strip its fragment and trailing slash."""
    base_url = F.substring_index(F.trim(url), "#", 1)
    origin_pattern = f"{_SCHEME}[^/?]*"
    normalized = F.concat(
        ascii_lower(F.regexp_extract(base_url, origin_pattern, 0)),
        F.regexp_replace(base_url, origin_pattern, ""),
    )
    return F.when(is_web_link(url), F.regexp_replace(normalized, r"/\z", ""))


def link_host(url: Column) -> Column:
    """Return the lowercase host of ``url`` without port or leading ``www.``, or null if empty."""
    host = F.regexp_extract(F.trim(url), rf"{_SCHEME}(?i:www\.)?([^/:?#]*)", 1)
    return ascii_lower(F.nullif(host, F.lit("")))
