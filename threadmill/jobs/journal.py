"""Journals that store the outcome of each log row alongside the tables it modified.

Every log has two tables: ``<log>_accepted`` and ``<log>_quarantine``, which holds the rejected
rows with their ``reason``. Both are committed together with the data changes, so later runs can
use them to skip exactly the rows that were already processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from threadmill.frames import with_pushdown_barrier
from threadmill.operators.constraints import accepted, filter_rejected, with_outcome
from threadmill.operators.requests import FORM_FIELDS
from threadmill.schema import BIGINT, LOGS, TEXT, TIME, build_schema
from threadmill.sources.changes import Change, append
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import materialize, scratch_scope


@contextmanager
def job(
    spark: SparkSession, source: str, target: str | None
) -> Iterator[tuple[Dataset, Dataset]]:
    """Yield the source and target datasets, and drop scratch tables on exit."""
    source_dataset = Dataset.open(spark, source)
    with scratch_scope():
        yield source_dataset, source_dataset.continued_at(target)


@dataclass(frozen=True)
class Journal:
    """Tracks the accepted and quarantined rows of one log."""

    log: str
    schema: StructType

    @property
    def accepted_table(self) -> str:
        return f"{self.log}_accepted"

    @property
    def quarantine_table(self) -> str:
        return f"{self.log}_quarantine"

    def unseen(self, forum: Dataset, batch: DataFrame) -> DataFrame:
        """Return the log rows in ``batch`` that ``forum`` has not processed yet."""
        return (
            drop_processed_rows(batch, self.outcomes(forum))
            if forum.has(self.accepted_table)
            else batch
        )

    def record(self, validated: DataFrame) -> list[Change]:
        """Build the changes that append validated rows to the accepted and quarantine tables."""
        rows = validated.to(self.schema)
        return [
            append(self.accepted_table, accepted(rows)),
            append(self.quarantine_table, filter_rejected(rows)),
        ]

    def outcomes(self, forum: Dataset, success: str = "accepted") -> DataFrame:
        """Return every processed row with its ``outcome``."""
        rows = forum.table(self.accepted_table).unionByName(
            forum.table(self.quarantine_table)
        )
        return with_outcome(rows, success)


def drop_processed_rows(
    batch: DataFrame, processed: DataFrame, key: str = "seq"
) -> DataFrame:
    """Return the rows of ``batch`` whose monotonically increasing ``key`` is not in ``processed``.

    ``processed`` is scanned only from the batch's minimum key onward and is filtered to the batch's
    keys before the shuffle, so the cost of a small batch does not grow with the history.
    """
    recent = processed.filter(F.col(key) >= F.lit(batch.agg(F.min(key)).first()[0]))
    if recent.isEmpty():
        return batch
    duplicates = recent.join(batch.select(key).distinct(), key, "left_semi")
    return materialize(
        with_pushdown_barrier(batch.distinct()).join(duplicates, key, "left_anti")
    )


def deduplicate_new_rows(
    forum: Dataset, batch: DataFrame, processed_table: str
) -> DataFrame:
    """Materialize the distinct rows whose key (the first column) is not in ``processed_table``."""
    if forum.has(processed_table):
        batch = drop_processed_rows(
            batch, forum.table(processed_table), batch.columns[0]
        )
    return materialize(batch.distinct())


def _build_journal(log: str, **result_fields: DataType) -> Journal:
    return Journal(
        log, StructType([*LOGS[log], *build_schema(reason=TEXT, **result_fields)])
    )


SUBMISSIONS = _build_journal("submissions", id=BIGINT, created_at=TIME, updated_at=TIME)
SESSION_LOG = _build_journal("session_log", id=BIGINT)
VOTE_LOG = _build_journal("vote_log")
DELETIONS = _build_journal("deletions")

# Store only decoded requests, because a raw body may contain a password.
REQUESTS = Journal(
    "request_log",
    build_schema(
        seq=BIGINT,
        ts=TIME,
        method=TEXT,
        path=TEXT,
        token=TEXT,
        form=build_schema(**dict.fromkeys(FORM_FIELDS, TEXT)),
        user_id=BIGINT,
        reason=TEXT,
        id=BIGINT,
    ),
)
