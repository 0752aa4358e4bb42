"""Generate a small forum dataset with frequent key collisions and edge cases.

All names, tokens, passwords and malformed requests are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from urllib.parse import quote, quote_plus

from threadmill.schema import SCHEMAS

_FIRST_ID = {"user": 2**40, "community": 0, "post": 2**33}
_STORED_ROW_COUNTS = {"user": 30, "community": 6, "post": 110}

_TEXT_FRAGMENTS = (
    *(
        "word",
        "über",
        "слово",
        "🙂",
        " ",
        " ",
        "\n",
        "\n\n",
        "\r\n",
        " \n \n\n",
        "<b>",
        "&",
        '"',
    ),
    *(
        "*",
        "**",
        "~~",
        "`",
        "[",
        "](",
        ")",
        "[a](https://x.test/?a=1&b)",
        "http://",
        "$1",
        "\\",
    ),
    *(":", ":fire:", ":+1:", ":nope:", ":Fire:"),
)
_URLS = (
    *(
        "https://a.test/x",
        " HTTPS://A.test/x/ ",
        "https://a.test/x#top",
        "https://a.test/X",
    ),
    *(
        "http://www.B.test:80?Q",
        "http://WWW.www.b.test",
        "http://É.test/",
        "http://www.",
    ),
    *("http://", "https://a.test/x/\n", "\thttp://a.test", "ftp://a.test", "", None),
)
_DIRECTIONS = (
    ("1",) * 9 + ("-1",) * 6 + ("0", "+1", " -01 ", "-0", "2", "257", "1.0", "1\n", "")
)

# DST edge cases: the second timestamp does not exist in New York and the third is ambiguous.
_STORED_TIMES = (
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 5, 30),
    datetime(2024, 6, 30, 23, 59, 58),
    datetime(2024, 7, 1),
    datetime(2024, 7, 2),
)


def generate_edge_case_text(rng: random.Random) -> str:
    """Return a random mix of words, Markdown markers, HTML and emoji codes."""
    return "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(16)))


def generate_edge_case_forum(
    seed: int, num_events: int = 2400
) -> dict[str, list[dict]]:
    """Generate a forum export and its event logs.

    Users, communities, posts, names and tokens each have a hot key drawn about a third of the time.
    """
    generator = _ForumGenerator(random.Random(seed))
    tables = {**generator.export(), **generator.logs(num_events)}
    return {
        name: [
            {column: row.get(column) for column in SCHEMAS[name].names} for row in rows
        ]
        for name, rows in tables.items()
    }


class _ForumGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def sometimes(self, probability: float, value, default):
        return value if self.chance.random() < probability else default

    def skewed(self, count: int) -> int:
        return self.sometimes(1 / 3, 1, self.chance.randrange(count))

    def reference(self, kind: str) -> int | None:
        """Return a nullable foreign key to an existing, missing or not yet assigned id."""
        return self.sometimes(
            0.04,
            None,
            _FIRST_ID[kind] + self.skewed(int(_STORED_ROW_COUNTS[kind] * 1.4)),
        )

    def ids(self, kind: str) -> list[int]:
        return [
            _FIRST_ID[kind] + index
            for index in range(_STORED_ROW_COUNTS[kind])
            if index % 11 != 3
        ]

    def name(self) -> str:
        prefix = self.chance.choice(
            ("rene", "RENE", "René", "René", "rene", " rene", "Жук<&>")
        )
        typical_name = f"{prefix}{self.skewed(25)}{self.chance.choice(('', '', ' '))}"
        edge_cases = ("", " ", "🙂" * 30, "🙂" * 50, "x" * 50, "x" * 50 + " ")
        return self.sometimes(0.1, self.chance.choice(edge_cases), typical_name)

    def token(self) -> str:
        edge_case = self.chance.choice(("$T+1", "$t+1 ", "100%", "t" * 50, "t" * 51))
        return self.sometimes(0.1, edge_case, f"$t+{self.skewed(24)}")

    def text(self, max_length: int) -> str | None:
        edge_case = self.chance.choice(
            (None, "🙂" * max_length, "x" * (max_length + 1))
        )
        return self.sometimes(0.1, edge_case, generate_edge_case_text(self.chance))

    def stamped(self, **row) -> dict:
        random_ts = datetime(2024, 1, 1) + timedelta(hours=self.chance.randrange(4000))
        created_at = self.sometimes(0.5, self.chance.choice(_STORED_TIMES), random_ts)
        return {
            **row,
            "created_at": created_at,
            "updated_at": created_at + timedelta(days=3),
        }

    def post(self) -> dict:
        return {
            "title": self.text(300),
            "url": self.chance.choice(_URLS),
            "user_id": self.reference("user"),
            "community_id": self.reference("community"),
        }

    def comment(self) -> dict:
        return {**self.vote_key(), "text": self.text(10000)}

    def vote_key(self) -> dict:
        hot_key = {"user_id": _FIRST_ID["user"] + 1, "post_id": _FIRST_ID["post"] + 1}
        random_key = {
            "user_id": self.reference("user"),
            "post_id": self.reference("post"),
        }
        return self.sometimes(0.25, hot_key, random_key)

    def export(self) -> dict[str, list[dict]]:
        vote_keys = dict.fromkeys(tuple(self.vote_key().values()) for _ in range(1500))
        votes = [
            self.stamped(
                user_id=user_id,
                post_id=post_id,
                vote_direction=self.chance.choice((1,) * 9 + (-1,) * 4 + (0, None, 5)),
                seq=self.sometimes(0.2, self.chance.randrange(4000), -1),
            )
            for user_id, post_id in vote_keys
            if user_id and post_id
        ]
        tokens = [*(f"$t+{index}" for index in range(2, 16)), "t" * 51, None, None]
        future_user_id = _FIRST_ID["user"] + _STORED_ROW_COUNTS["user"] + 6
        owner_ids = [
            None,
            future_user_id,
            future_user_id + 10**6,
            *(self.reference("user") for _ in tokens),
        ]
        return {
            "users": [
                self.stamped(id=id_, username=self.name()) for id_ in self.ids("user")
            ],
            "communities": [
                self.stamped(
                    id=id_,
                    name=f"{self.name()}{' ' * id_}",
                    description=self.text(1000),
                )
                for id_ in self.ids("community")
            ],
            "sessions": [
                {"id": 3 * index, "user_id": owner_id, "token": token}
                for index, (token, owner_id) in enumerate(zip(tokens, owner_ids))
            ],
            "posts": [self.stamped(id=id_, **self.post()) for id_ in self.ids("post")],
            "votes": votes,
            "post_comments": [
                self.stamped(id=id_, **self.comment()) for id_ in range(-5, 200)
            ],
            "emoji_codes": [
                {"code": "fire", "emoji": "🔥"},
                {"code": "+1", "emoji": ":fire:$1"},
            ],
        }

    def logs(self, num_events: int) -> dict[str, list[dict]]:
        event_factories = {
            "request_log": self.request,
            "session_log": self.session_event,
            "vote_log": self.vote,
            "submissions": self.submission,
            "deletions": self.deletion,
        }
        logs: dict[str, list[dict]] = {name: [] for name in event_factories}
        seq, clock = 0, datetime(2024, 6, 30, 20)
        for index in range(num_events):
            seq += 2**61 if index == num_events - 20 else self.chance.randrange(1, 4)
            clock += timedelta(
                minutes=self.sometimes(0.03, 250, self.chance.choice((0, 0, 5)))
            )
            lateness = timedelta(
                minutes=self.sometimes(0.05, self.chance.randrange(3000), 0)
            )
            subsecond_offset = timedelta(
                microseconds=self.chance.choice((0, 0, 1, 999_999))
            )
            event_time = self.sometimes(0.02, _STORED_TIMES[1], clock - lateness)
            metadata = {"seq": seq, "ts": event_time + subsecond_offset}
            (name,) = self.chance.choices(
                list(event_factories), weights=(50, 9, 22, 16, 3)
            )
            logs[name].append({**metadata, **event_factories[name]()})
            kind = {"/auth/login": "login", "/logout": "logout"}.get(
                logs[name][-1].get("path")
            )
            if kind and self.chance.random() < 0.8:
                event = {**metadata, **self.session_event()}
                logs["session_log"].append(
                    self.sometimes(0.8, {**event, "kind": kind}, event)
                )
        for row in logs["submissions"][::9]:
            row["ts"] = None
        for rows in logs.values():
            rows += self.chance.choices(rows, k=len(rows) // 10)
            self.chance.shuffle(rows)
        return logs

    def session_event(self) -> dict:
        kind = self.chance.choice(
            ("login", "login", "login", "logout", "logout", "renew")
        )
        return {"kind": kind, "token": self.token(), "user_id": self.reference("user")}

    def vote(self) -> dict:
        return {
            **self.vote_key(),
            "vote_direction": self.chance.choice((*_DIRECTIONS, None)),
        }

    def submission(self) -> dict:
        kind = self.chance.choice(
            ("user", "user", "community", "post", "comment", "poll")
        )
        names = {
            column: self.sometimes(0.05, None, self.name())
            for column in ("username", "name")
        }
        description = self.text(1000)
        return {
            "kind": kind,
            **names,
            "description": description,
            **self.comment(),
            **self.post(),
        }

    def deletion(self) -> dict:
        target_ids = {}
        for kind, first_id in _FIRST_ID.items():
            non_hot_id = first_id + self.chance.randrange(
                2, 2 * _STORED_ROW_COUNTS[kind]
            )
            target_ids[f"{kind}_id"] = self.sometimes(0.05, None, non_hot_id)
        kinds = ("user",) * 6 + ("post",) * 3 + ("community", "vote")
        return {"kind": self.chance.choice(kinds), **target_ids}

    def number_text(self, kind: str) -> str:
        id_ = self.reference(kind)
        edge_cases = ("", f"+0{id_}", f" {id_} ", f"{id_}.0", f"\t{id_}", "9" * 20)
        return self.sometimes(0.15, self.chance.choice(edge_cases), str(id_))

    def request(self) -> dict:
        post_path = f"/post/{self.number_text('post')}"
        method, path = self.chance.choice(
            [
                ("POST", path)
                for path in ("/auth/signup", "/createPost", "/createComment")
            ]
            + [("POST", "/auth/login"), ("POST", "/vote"), ("GET", post_path)] * 2
            + [("GET", "/logout"), ("GET", f"/r/{quote(self.name())}")]
            + [(self.chance.choice(("GET", "POST", "get")), self.stray_path())]
        )
        return {
            "method": method,
            "path": path,
            "cookie": self.cookie(),
            "body": self.body(),
        }

    def stray_path(self) -> str:
        paths = (
            "/",
            "/createPost",
            "/vote",
            "/Vote",
            "/logout",
            "/auth/logout",
            "/r/a%",
            "/post",
        )
        return self.chance.choice(paths)

    def cookie(self) -> str | None:
        token = self.sometimes(0.2, self.token(), quote(self.token(), safe=""))
        edge_cases = (
            None,
            "",
            "SESSION=; SESSION=x",
            f"session={token}",
            f"SESSION; SESSION = {token} ;",
        )
        return self.sometimes(
            0.15, self.chance.choice(edge_cases), f"a=b=c; SESSION={token}; SESSION=x"
        )

    def body(self) -> str | None:
        fields = {
            "username": self.name(),
            "password": "made-up-secret",
            "postId": self.number_text("post"),
            "communityId": self.number_text("community"),
            "voteDirection": self.chance.choice(_DIRECTIONS),
            "url": self.chance.choice(_URLS),
            "title": self.text(300),
            "text": self.sometimes(
                0.03, "x" * 10001, generate_edge_case_text(self.chance)
            ),
        }
        pairs = [
            f"{key}={quote_plus(value)}"
            for key, value in fields.items()
            if value is not None and self.chance.random() < 0.95
        ]
        edge_case = self.chance.choice(
            ("", "flag", "a=%", "b=%+1", "p%6FstId=1", "Title=x=y", "=&=")
        )
        pairs += self.sometimes(0.12, [edge_case], [])
        self.chance.shuffle(pairs)
        return self.sometimes(0.03, None, "&".join(pairs))
