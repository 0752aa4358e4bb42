"""Row-by-row reference implementation of the forum, used to validate the batch jobs."""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime
from urllib.parse import parse_qsl, unquote

from threadmill.schema import SCHEMAS

_MAX_LENGTHS = {
    "username": 50,
    "name": 30,
    "description": 1000,
    "token": 50,
    "title": 300,
    "url": 2000,
    "text": 10000,
}
_PARENT_TABLES = {"user_id": "users", "community_id": "communities", "post_id": "posts"}
_TABLE_BY_KIND = {
    "user": "users",
    "community": "communities",
    "post": "posts",
    "comment": "post_comments",
}


def _has_invalid_escape(text: str) -> bool:
    return any(
        not re.match("[0-9A-Fa-f]{2}", segment) for segment in text.split("%")[1:]
    )


def parse_form(body: str | None) -> dict[str, str] | None:
    """Parse a URL-encoded form body into fields, or return None if it is malformed."""
    pairs = parse_qsl(body or "", keep_blank_values=True)
    return (
        None
        if _has_invalid_escape(body or "") or len(dict(pairs)) < len(pairs)
        else dict(pairs)
    )


def parse_session_token(cookie: str | None) -> str | None:
    for pair in (cookie or "").split(";"):
        name, separator, value = (part.strip(" ") for part in pair.partition("="))
        if name == "SESSION" and separator:
            return (value if _has_invalid_escape(value) else unquote(value)) or None
    return None


def integer_of(text: str | None) -> int | None:
    return int(text) if re.fullmatch(" *[+-]?[0-9]+ *", text or "") else None


def folded(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name.rstrip(" ").lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def escaped(text: str) -> str:
    return text.translate(
        str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"})
    )


def reference_render(text: str | None) -> str | None:
    if text is None:
        return None
    html = ""
    for paragraph in re.split("\n{2,}", escaped(text.replace("\r\n", "\n"))):
        parts = re.split("`([^`\n]+)`", paragraph.strip(" \n"))
        parts[0::2] = map(_inline, parts[0::2])
        parts[1::2] = (f"<code>{code}</code>" for code in parts[1::2])
        html += f"<p>{''.join(parts)}</p>\n" if parts != [""] else ""
    return html


def _inline(text: str) -> str:
    for marker, tag in (("**", "strong"), ("*", "em"), ("~~", "del")):
        delimiter = re.escape(marker)
        text = re.sub(
            f"{delimiter}([^{marker[0]}\n]+){delimiter}", rf"<{tag}>\1</{tag}>", text
        )
    return re.sub(
        r"\[([^][\n]+)]\((https?://[^ \n<()]*)\)", r'<a href="\2">\1</a>', text
    )


def reference_replace_emoji(
    text: str | None, emoji_by_code: dict[str, str]
) -> tuple[str | None, int]:
    """Replace known emoji codes and return the new text and the replacement count."""
    if text is None:
        return None, 0
    code_pattern = re.compile(":([A-Za-z0-9_+-]+):")
    replaced_text = code_pattern.sub(
        lambda match: emoji_by_code.get(match[1], match[0]), text
    )
    return replaced_text, sum(
        code in emoji_by_code for code in code_pattern.findall(text)
    )


def deduplicate_and_sort(log: list[dict]) -> list[dict]:
    """Return the log rows deduplicated and sorted by ``seq``."""
    return sorted({row["seq"]: row for row in log}.values(), key=lambda row: row["seq"])


class RejectedError(Exception):
    """Raised when an action is rejected, with the rejection reason as its argument."""


def try_action(action, *args) -> tuple[str, int | None]:
    """Run a ``ReferenceSite`` action and return its outcome and resulting id, if any."""
    try:
        return "accepted", action(*args)
    except RejectedError as error:
        return error.args[0], None


class ReferenceSite:
    """In-memory model of the six forum tables, updated one statement at a time."""

    def __init__(self, export: dict[str, list[dict]]) -> None:
        id_tables = ("sessions", *_TABLE_BY_KIND.values())
        self.tables = {
            name: {row["id"]: dict(row) for row in export[name]} for name in id_tables
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.tables["votes"] = {
            (v["user_id"], v["post_id"]): dict(v) for v in export["votes"]
        }

    def rows(self, table: str) -> list[dict]:
        columns = SCHEMAS[table].names
        return [
            {column: row[column] for column in columns}
            for row in self.tables[table].values()
        ]

    def find(self, table: str, column: str, value: str | None) -> dict | None:
        """Return the lowest-id row matching the exact token or normalized name, if any."""
        normalize = str if column == "token" else folded
        for _, row in sorted(self.tables[table].items()):
            if None not in (value, row[column]) and normalize(value) == normalize(
                row[column]
            ):
                return row
        return None

    def _check_parents(self, row: dict) -> None:
        for column, parent in _PARENT_TABLES.items():
            if row.get(column) is not None and row[column] not in self.tables[parent]:
                raise RejectedError("unknown_parent")

    def insert(self, table: str, values: dict) -> int:
        row = {column: values.get(column) for column in SCHEMAS[table].names}
        if row.get("username", "") is None or row.get("name", "") is None:
            raise RejectedError("missing_value")
        if any(
            len(row.get(column) or "") > limit for column, limit in _MAX_LENGTHS.items()
        ):
            raise RejectedError("too_long")
        self._check_parents(row)
        unique_columns = row.keys() & {"username", "name", "token"}
        if any(self.find(table, column, row[column]) for column in unique_columns):
            raise RejectedError("duplicate")
        self.last_ids[table] += 1
        event_time = (values["ts"] or datetime(2024, 7, 15)).replace(microsecond=0)
        row.update(
            id=self.last_ids[table], created_at=event_time, updated_at=event_time
        )
        self.tables[table][row["id"]] = row
        return row["id"]

    def submit(self, row: dict) -> int:
        if row["kind"] not in _TABLE_BY_KIND:
            raise RejectedError("unknown_kind")
        if row["kind"] == "post" and not row["community_id"]:
            raise RejectedError("missing_community")
        return self.insert(_TABLE_BY_KIND[row["kind"]], row)

    def vote(self, row: dict) -> None:
        direction = integer_of(row["vote_direction"])
        key = (row["user_id"], row["post_id"])
        if direction not in (-1, 0, 1):
            raise RejectedError("bad_direction")
        if None in key:
            raise RejectedError("missing_value")
        self._check_parents(row)
        event_time = row["ts"].replace(microsecond=0)
        new_vote = {
            **row,
            "vote_direction": direction,
            "created_at": event_time,
            "updated_at": event_time,
        }
        vote = self.tables["votes"].setdefault(key, new_vote)
        if row["seq"] > vote["seq"]:
            vote.update(vote_direction=direction, seq=row["seq"])
        vote["created_at"] = min(vote["created_at"], event_time)
        vote["updated_at"] = max(vote["updated_at"], event_time)

    def log_in_or_out(self, row: dict) -> int | None:
        if row["kind"] == "login":
            return self.insert("sessions", row)
        if row["kind"] != "logout":
            raise RejectedError("unknown_kind")
        if not (session := self.find("sessions", "token", row["token"])):
            raise RejectedError("not_live")
        del self.tables["sessions"][session["id"]]
        return None

    def delete(self, row: dict) -> None:
        column = f"{row['kind']}_id"
        if column not in _PARENT_TABLES:
            raise RejectedError("unknown_kind")
        if not self.tables[_PARENT_TABLES[column]].pop(row[column], None):
            raise RejectedError("unknown_id")
        for table, rows in self.tables.items():
            for key in [
                key for key, child in rows.items() if child.get(column) == row[column]
            ]:
                if column == "user_id" and table in ("posts", "post_comments"):
                    rows[key]["user_id"] = None
                elif table == "posts":
                    self.delete({"kind": "post", "post_id": key})
                else:
                    del rows[key]

    def session_of(self, request: dict) -> dict:
        session = self.find("sessions", "token", parse_session_token(request["cookie"]))
        if not session or session["user_id"] not in self.tables["users"]:
            raise RejectedError("unauthorized")
        return session

    def log_out(self, request: dict) -> int:
        """Delete the request's session and return its user id."""
        return self.tables["sessions"].pop(self.session_of(request)["id"])["user_id"]

    def serve(self, request: dict, issued_token: str | None) -> int | None:
        if (form := parse_form(request["body"])) is None:
            raise RejectedError("malformed")
        row = {**form, "seq": request["seq"], "ts": request["ts"]}
        if request["path"] == "/auth/signup":
            return self.insert("users", row)
        if request["path"] == "/auth/login":
            if not (user := self.find("users", "username", form.get("username"))):
                raise RejectedError("unknown_user")
            if issued_token is None:
                raise RejectedError("wrong_password")
            return self.insert(
                "sessions", {**row, "user_id": user["id"], "token": issued_token}
            )
        if request["path"] == "/logout":
            self.log_out(request)
            return None
        row["user_id"] = self.session_of(request)["user_id"]
        for column, field in (("post_id", "postId"), ("community_id", "communityId")):
            parsed_id = integer_of(form.get(field))
            row[column] = form.get(field) if parsed_id is None else parsed_id
        if request["path"] == "/vote":
            row.update(community_id=None, vote_direction=form.get("voteDirection"))
            return self.vote(row)
        if request["path"] == "/createComment":
            return self.insert("post_comments", row)
        if not form.get("communityId"):
            raise RejectedError("missing_community")
        return self.insert("posts", row)


def serve_requests(export: dict[str, list[dict]]) -> tuple[ReferenceSite, list[tuple]]:
    """Replay all write requests; return the site and (seq, path, outcome, new id) per request."""
    post_paths = (
        "/auth/signup",
        "/auth/login",
        "/vote",
        "/createPost",
        "/createComment",
    )
    write_routes = {("GET", "/logout"), *(("POST", path) for path in post_paths)}
    tokens_by_seq = {
        row["seq"]: row["token"]
        for row in export["session_log"]
        if row["kind"] == "login"
    }
    site = ReferenceSite(export)
    return site, [
        (
            row["seq"],
            row["path"],
            *try_action(site.serve, row, tokens_by_seq.get(row["seq"])),
        )
        for row in deduplicate_and_sort(export["request_log"])
        if (row["method"], row["path"]) in write_routes
    ]


def apply_change_logs(
    export: dict[str, list[dict]],
) -> tuple[ReferenceSite, list[tuple]]:
    """Apply the four change logs; return the site and (log, seq, kind, outcome, new id) per row."""
    site = ReferenceSite(export)
    actions = {
        "submissions": site.submit,
        "vote_log": site.vote,
        "session_log": site.log_in_or_out,
        "deletions": site.delete,
    }
    return site, [
        (
            row["log"],
            row["seq"],
            row.get("kind", "vote"),
            *try_action(actions[row["log"]], row),
        )
        for row in deduplicate_and_sort(
            [{**row, "log": log} for log in actions for row in export[log]]
        )
    ]
