"""Allow or block URLs using site and glob rules, all matched in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import iter_text_chunks
from threadmill.llm.shipping import ship_library
from threadmill.llm.urls import host_and_path, resolved_host_and_path
from threadmill.llm.wildcards import GlobAutomaton, escape_glob

_CHUNK_BYTES = 1 << 20

# Hostname patterns for gambling, drug, adult, spam and advertising sites.
BLOCKED_HOST_PATTERNS = (
    "*casino*",
    "*-bets.*",
    "*-pills.*",
    "adult-*",
    "*porn*",
    "spam-*",
    "ads-*",
)
# Extensions of non-text files.
BLOCKED_EXTENSIONS = (".apk", ".exe", ".iso", ".torrent", ".zip")


@dataclass(frozen=True)
class Rule:
    """A verdict for the canonical URLs that match any of ``patterns`` (see ``GlobAutomaton``)."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def build_site_rules(verdicts: Mapping[str, str]) -> list[Rule]:
    """Build rules matching a host, its subdomains and a path prefix, e.g. ``example.org/en/``.

    Rules are sorted by descending site length so that the longest match takes precedence.
    """
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, _, path = site.partition("/")
        pattern = f"{escape_glob(host.lower())}/{escape_glob(path)}**"
        rules.append(Rule(site, verdicts[site], (pattern, f"*.{pattern}")))
    return rules


def build_blocklist_rules() -> list[Rule]:
    """Build rules that block ``BLOCKED_HOST_PATTERNS`` and ``BLOCKED_EXTENSIONS``.

    Subdomains of a blocked host are also blocked.
    """
    host_globs = (
        f"{subdomain}{host}**"
        for host in BLOCKED_HOST_PATTERNS
        for subdomain in ("", "*.")
    )
    file_globs = (f"*/**{extension}" for extension in BLOCKED_EXTENSIONS)
    return [
        Rule("unwanted host", "block", (*host_globs,)),
        Rule("download", "block", (*file_globs,)),
    ]


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    resolve: bool = False,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, first matching ``rule`` and ``verdict``.

    Rules match the canonical URL: the ASCII-lowercased host plus the path, without scheme, query
    or fragment. ``resolve`` also strips user info and port, decodes unreserved characters and
    removes dot segments. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. Rows are evaluated independently
    and without a shuffle, so duplicates get the same verdict.
    """
    ship_library(pages.sparkSession)
    automaton = GlobAutomaton([pattern for rule in rules for pattern in rule.patterns])
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict) for rule in rules for _ in rule.patterns),
            (None, default),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((automaton, outcomes))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher, pattern_outcomes = broadcast_rules.value
        for urls in iter_text_chunks(batches, _CHUNK_BYTES):
            yield pattern_outcomes.take(
                np.mod(matcher.first_match(urls.to_pylist()), len(pattern_outcomes))
            )

    host, path = (resolved_host_and_path if resolve else host_and_path)(F.col("url"))
    outcome = match_rules(F.concat(host, path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )
