"""Parsing of HTTP request cookies, form bodies and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_SESSION_COOKIE = r"(?:\A|;) *SESSION *=([^;]*)"

# Site routes: prefixes followed by a path parameter, and fixed routes without parameters.
ROUTE_PREFIXES = ("/post/", "/r/", "/sort/", "/static/")
FIXED_ROUTES = (
    "/",
    "/communities",
    "/vote",
    "/createPost",
    "/createComment",
    "/individualPost",
    "/logout",
    "/auth/login",
    "/auth/logout",
    "/auth/signup",
)


def _decode_keeping_plus(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` bytes as UTF-8, preserving plus signs; return null on an invalid escape."""
    return F.when(~text.rlike(_INVALID_ESCAPE), _decode_keeping_plus(text))


def session_token(cookie: Column) -> Column:
    """Return the first ``SESSION`` cookie, decoded if possible, or null if missing or empty."""
    value = F.trim(F.regexp_extract(cookie, _SESSION_COOKIE, 1))
    return F.when(value.rlike(_INVALID_ESCAPE), value).when(
        value != "", _decode_keeping_plus(value)
    )


def parse_form_fields(body: Column) -> Column:
    """Parse a form body into decoded ``key``/``value`` pairs; return null on an invalid escape."""

    def decode_pair(pair: Column) -> Column:
        key_and_value = F.split(pair, "=", 2)
        return F.struct(
            F.try_url_decode(key_and_value[0]).alias("key"),
            F.try_url_decode(F.coalesce(F.get(key_and_value, 1), F.lit(""))).alias(
                "value"
            ),
        )

    text = F.coalesce(body, F.lit(""))
    pairs = F.array_remove(F.split(text, "&"), "")
    return F.when(~text.rlike(_INVALID_ESCAPE), F.transform(pairs, decode_pair))


def form_fields_to_map(fields: Column) -> Column:
    """Convert ``parse_form_fields`` output to a map; return null on null input or duplicate keys."""
    num_distinct_keys = F.array_size(F.array_distinct(fields["key"]))
    return F.when(num_distinct_keys == F.array_size(fields), F.map_from_entries(fields))


def path_parameter(path: Column, prefix: str) -> Column:
    """Return the part of ``path`` after ``prefix``, or null if the prefix does not match."""
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def route(path: Column) -> Column:
    """Return the route that matches ``path``, or ``other`` if none does."""
    matched = F.when(path.isin(*FIXED_ROUTES), path)
    for prefix in ROUTE_PREFIXES:
        matched = matched.when(path.startswith(prefix), prefix)
    return matched.otherwise("other")
