"""Column expressions for parsing and normalizing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host and path after a URL's first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and raw path. Both are empty if ``://`` is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def resolved_host_and_path(url: Column) -> tuple[Column, Column]:
    """Like ``host_and_path``, but normalize equivalent forms that could bypass a rule.

    Strips user info, port and trailing dot from the host, decodes unreserved characters, and
    resolves ``.`` and ``..`` path segments. A host without a path gets ``/``.
    """
    host, path = host_and_path(_decode_unreserved(url))
    host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    return host, F.when(
        F.concat(host, path) != "", _remove_dot_segments(path)
    ).otherwise("")


def _decode_unreserved(text: Column) -> Column:
    hex_codes = "|".join(_UNRESERVED.encode().hex(" ").split())
    escaped_text = F.regexp_replace(text, f"(?i)%(?!{hex_codes})", "%25")
    return F.url_decode(F.replace(escaped_text, F.lit("+"), F.lit("%2B")))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        dot_segment_cases = F.when(segment == ".", stack).when(segment == "..", parent)
        return dot_segment_cases.otherwise(F.array_append(stack, segment))

    padded_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = F.split(F.substr(padded_path, F.lit(2)), "/")
    stack = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    resolved_path = F.concat(F.lit("/"), F.array_join(stack, "/"))
    return F.when((path == "") | path.contains("/."), resolved_path).otherwise(path)
