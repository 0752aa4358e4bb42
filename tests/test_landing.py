"""Tests for ingesting raw request logs into a table partitioned by day."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from tests.helpers import row_multiset
from threadmill.jobs.landing import land_request_files
from threadmill.sources.dataset import Dataset


def line(seq: int, ts: str, **fields: str) -> str:
    return json.dumps({"seq": seq, "ts": ts, "method": "GET", "path": "/", **fields})


def test_landing_deduplicates_and_quarantines_malformed_lines(spark, tmp_path, target):
    first_line = line(1, "2024-03-10T02:30:00.000001", cookie="a=b", body="é🙂\n")
    # These lines are intentionally malformed.
    malformed_lines = [
        first_line[:30],
        first_line[:30],
        line(9, "yesterday"),
        '{"seq": 8}',
        "[]",
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.json").write_text(
        "\n".join(
            [first_line, first_line, line(2, "2024-03-11T00:00:00"), *malformed_lines]
        )
    )
    land_request_files(spark, str(raw_dir), target)

    (raw_dir / "b.json").write_text(
        "\n".join([first_line, line(3, "2024-03-10T23:59:59.999999")])
    )
    assert row_multiset(
        land_request_files(spark, str(raw_dir), target)
    ) == row_multiset(
        [
            ("2024-03-10", 2, 1, 3, 1, 3),
            ("2024-03-11", 1, 2, 2, 0, 0),
            ("quarantine", 5, None, None, None, None),
        ]
    )
    assert len(list(Path(target).glob("request_log.parquet/day=*"))) == 2
    landed_df = Dataset.open(spark, target).table("request_log").filter("seq = 1")
    assert row_multiset(landed_df) == row_multiset(
        [(1, datetime(2024, 3, 10, 2, 30, 0, 1), "GET", "/", "a=b", "é🙂\n")]
    )
    quarantined_df = spark.read.parquet(f"{target}/unreadable_lines.parquet")
    assert {row.line for row in quarantined_df.collect()} == set(malformed_lines)
