"""Parsing the raw request log into structured columns."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.values import parse_direction, parse_integer
from threadmill.functions.web import (
    parse_form_fields,
    form_fields_to_map,
    path_parameter,
    percent_decode,
    session_token,
)


class Route(NamedTuple):
    method: str
    path: str


SIGNUP = Route("POST", "/auth/signup")
LOGIN = Route("POST", "/auth/login")
LOGOUT = Route("GET", "/logout")
VOTE = Route("POST", "/vote")
CREATE_POST = Route("POST", "/createPost")
CREATE_COMMENT = Route("POST", "/createComment")
POST_FORM = Route("GET", "/createPost")

CONTENT_ROUTES = (VOTE, CREATE_POST, CREATE_COMMENT)
WRITE_ROUTES = (SIGNUP, LOGIN, LOGOUT, *CONTENT_ROUTES)
PROTECTED_ROUTES = (*CONTENT_ROUTES, POST_FORM)

# Allowlist of form fields, keyed by column name. It never includes the password.
FORM_FIELDS = {
    "username": "username",
    "post_id": "postId",
    "vote_direction": "voteDirection",
    "community_id": "communityId",
    "title": "title",
    "url": "url",
    "text": "text",
}
_MALFORMED_BODY = "%"
# Matches a body with only vote, post and comment fields, and no invalid percent-encoding.
_CONTENT_FIELD = "|".join(
    key for name, key in FORM_FIELDS.items() if name != "username"
)
_CONTENT_BODY = rf"\A(?:(?:{_CONTENT_FIELD})=(?:[^&%]++|%[0-9A-Fa-f]{{2}})*+&?)*+\z"


def is_route(*routes: Route) -> Column:
    conditions = (
        F.expr(f"method = '{method}' AND path = '{path}'") for method, path in routes
    )
    return reduce(operator.or_, conditions)


def with_token(request_log: DataFrame) -> DataFrame:
    """Replace the cookie header with the session ``token``."""
    return request_log.withColumn("token", session_token(F.col("cookie"))).drop(
        "cookie"
    )


def decode(request_log: DataFrame) -> DataFrame:
    """Replace the cookie and body with ``token``, ``malformed`` and the ``form`` struct."""
    parsed_df = (
        with_token(request_log)
        .withColumn("form", parse_form_fields(F.col("body")))
        .drop("body")
    )
    fields_sql = ", ".join(
        f"form['{key}'] AS {name}" for name, key in FORM_FIELDS.items()
    )
    return parsed_df.withColumn("form", form_fields_to_map(F.col("form"))).withColumns(
        {"malformed": F.expr("form IS NULL"), "form": F.expr(f"struct({fields_sql})")}
    )


def redact_secrets(request_log: DataFrame) -> DataFrame:
    """Keep only ``FORM_FIELDS`` in each body, so it is safe to store and still decodes the same.

    Most bodies need no redaction and are not parsed.
    """
    fields = F.col("_fields")
    is_clean = F.col("_is_clean")
    allowed_fields = F.filter(
        fields, lambda pair: pair["key"].isin(*FORM_FIELDS.values())
    )
    encoded_pairs = F.transform(
        allowed_fields,
        lambda pair: F.concat_ws("=", pair.key, F.url_encode(pair.value)),
    )
    redacted_body = F.when(
        form_fields_to_map(fields).isNull(), _MALFORMED_BODY
    ).otherwise(F.array_join(encoded_pairs, "&"))
    raw_body = F.coalesce("body", F.lit(""))
    return (
        request_log.withColumn("_is_clean", raw_body.rlike(_CONTENT_BODY))
        .withColumn("_fields", F.when(~is_clean, parse_form_fields(raw_body)))
        .withColumn("body", F.when(is_clean, raw_body).otherwise(redacted_body))
        .drop("_is_clean", "_fields")
    )


def with_form_values(decoded_df: DataFrame) -> DataFrame:
    """Flatten ``form`` into columns that match the table schemas. Invalid numbers become null."""
    return decoded_df.withColumns(
        {
            **{
                name: F.col(f"form.{name}")
                for name in ("username", "title", "url", "text")
            },
            "post_id": parse_integer(F.col("form.post_id")),
            "community_id": parse_integer(F.col("form.community_id")),
            "direction": parse_direction(F.col("form.vote_direction")),
        }
    )


def get_post_page_views(request_log: DataFrame) -> DataFrame:
    """Return the requests for post pages, each with the requested ``post_id``."""
    page_views = request_log.filter("method = 'GET' AND startswith(path, '/post/')")
    post_id = parse_integer(path_parameter(F.col("path"), "/post/"))
    return page_views.withColumn("post_id", post_id).filter("post_id IS NOT NULL")


def get_community_page_views(request_log: DataFrame) -> DataFrame:
    """Return the requests for community pages, each with its decoded ``requested_name``."""
    page_views = request_log.filter("method = 'GET' AND startswith(path, '/r/')")
    community_name = percent_decode(path_parameter(F.col("path"), "/r/"))
    return page_views.withColumn("requested_name", community_name).filter(
        "requested_name IS NOT NULL"
    )
