"""Schemas, primary keys, length limits and foreign keys for the forum's tables and logs."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    ByteType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TINYINT = ByteType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of a stored table.

    ``limits`` maps each text column to its maximum length in code points. ``unique_name`` is a
    non-null name column with a uniqueness constraint. ``parents`` maps each foreign key
    column to the table whose ``id`` it references.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ("id",)
    limits: Mapping[str, int] = field(default_factory=dict)
    unique_name: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TIMESTAMP_FIELDS = {"created_at": TIME, "updated_at": TIME}
_ARRIVAL_FIELDS = {"seq": BIGINT, "ts": TIME}

USERS = Table(
    "users",
    build_schema(id=BIGINT, username=TEXT, **_TIMESTAMP_FIELDS),
    limits={"username": 50},
    unique_name="username",
)
COMMUNITIES = Table(
    "communities",
    build_schema(id=BIGINT, name=TEXT, description=TEXT, **_TIMESTAMP_FIELDS),
    limits={"name": 30, "description": 1000},
    unique_name="name",
)
SESSIONS = Table(
    "sessions",
    build_schema(id=BIGINT, user_id=BIGINT, token=TEXT),
    limits={"token": 50},
    parents={"user_id": "users"},
)
POSTS = Table(
    "posts",
    build_schema(
        id=BIGINT,
        title=TEXT,
        url=TEXT,
        user_id=BIGINT,
        community_id=BIGINT,
        **_TIMESTAMP_FIELDS,
    ),
    limits={"title": 300, "url": 2000},
    parents={"user_id": "users", "community_id": "communities"},
)
VOTES = Table(
    "votes",
    build_schema(
        user_id=BIGINT,
        post_id=BIGINT,
        vote_direction=TINYINT,
        seq=BIGINT,
        **_TIMESTAMP_FIELDS,
    ),
    key=("user_id", "post_id"),
    parents={"user_id": "users", "post_id": "posts"},
)
COMMENTS = Table(
    "post_comments",
    build_schema(
        id=BIGINT, user_id=BIGINT, post_id=BIGINT, text=TEXT, **_TIMESTAMP_FIELDS
    ),
    limits={"text": 10000},
    parents={"user_id": "users", "post_id": "posts"},
)

TABLES = {
    table.name: table
    for table in (USERS, COMMUNITIES, SESSIONS, POSTS, VOTES, COMMENTS)
}

# Target table for each submission kind.
TABLES_BY_KIND = {
    "user": USERS,
    "community": COMMUNITIES,
    "post": POSTS,
    "comment": COMMENTS,
}

# In every log, ``seq`` is the arrival order, and rows with the same ``seq`` are duplicates.
LOGS = {
    "request_log": build_schema(
        **_ARRIVAL_FIELDS, method=TEXT, path=TEXT, cookie=TEXT, body=TEXT
    ),
    "session_log": build_schema(
        **_ARRIVAL_FIELDS, kind=TEXT, token=TEXT, user_id=BIGINT
    ),
    "vote_log": build_schema(
        **_ARRIVAL_FIELDS, user_id=BIGINT, post_id=BIGINT, vote_direction=TEXT
    ),
    "submissions": build_schema(
        **_ARRIVAL_FIELDS,
        kind=TEXT,
        username=TEXT,
        name=TEXT,
        description=TEXT,
        user_id=BIGINT,
        community_id=BIGINT,
        post_id=BIGINT,
        title=TEXT,
        url=TEXT,
        text=TEXT,
    ),
    "deletions": build_schema(
        **_ARRIVAL_FIELDS,
        kind=TEXT,
        user_id=BIGINT,
        community_id=BIGINT,
        post_id=BIGINT,
    ),
}

SCHEMAS = {
    **{name: table.schema for name, table in TABLES.items()},
    **LOGS,
    "emoji_codes": build_schema(code=TEXT, emoji=TEXT),
}


def iter_dependency_levels(table_names: Collection[str]) -> Iterator[list[str]]:
    """Yield the given table names by topological level. Tables only reference earlier levels."""
    sorter = TopologicalSorter(
        {name: table.parents.values() for name, table in TABLES.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [name for name in ready if name in table_names]
        sorter.done(*ready)
