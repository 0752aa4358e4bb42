"""Streaming runner that applies each micro-batch to the stored tables exactly once."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadmill.frames import empty_dataframe, union_all
from threadmill.operators.timeline import MAX_SEQ, MIN_SEQ
from threadmill.schema import SCHEMAS
from threadmill.sources.changes import append, replace
from threadmill.sources.dataset import Dataset
from threadmill.sources.scratch import scratch_scope
from threadmill.streaming.arrivals import Arrivals, sanitize_log_rows

# Takes the current tables and one DataFrame of new rows per log, and stages its changes.
Step = Callable[..., Dataset]


class RowsHeldBack(UserWarning):
    """A stream's tables exclude rows that are buffered until another log catches up."""


class LogStream:
    """A streaming job, identified by ``name``, that applies ``logs`` to the tables at ``target``.

    Each batch ID is committed atomically with the batch's changes. If the job stops after that
    commit but before Spark checkpoints the batch, the batch is replayed and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        arrivals: Arrivals | None,
        name: str,
        logs: Sequence[str],
        backfill_batches: int = 3,
    ) -> None:
        self._spark = spark
        self._name = name
        self._logs = logs
        self._origin = Dataset.open(spark, source)
        self._target = self._origin.continued_at(target).location
        self._home = f"{self._target}/_streams/{name}"
        self._arrivals = arrivals or Arrivals.backfill(
            self._origin, logs, f"{self._home}/inbox", backfill_batches
        )

    def tables(self) -> Dataset:
        """Return the latest version of the tables."""
        return self._origin.continued_at(self._target)

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame for a job that reads a single log."""
        (log,) = self._logs
        return self._arrivals.read(self._spark, log)

    def run(self, step: Step, stream_df: DataFrame | None = None) -> Dataset:
        """Commit the changes ``step`` stages for each batch of ``stream_df`` (default: the log)."""
        stream_df = self.rows() if stream_df is None else stream_df
        last_batch_key = f"{self._name}.batch"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            forum = self.tables()
            if forum.marks.get(last_batch_key) != batch_id:
                with scratch_scope():
                    step(forum, batch_df).commit(marks={last_batch_key: batch_id})

        interval = self._arrivals.interval
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self._home}/checkpoint"
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(commit_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if last_batch_key not in self.tables().marks:
            # No input files have arrived yet. Commit an empty batch to create the job's tables.
            commit_batch(empty_dataframe(self._spark, stream_df.schema), -1)
        return self.tables()

    def run_in_step(self, step: Step) -> Dataset:
        """Like ``run``, but synchronize multiple logs that share a seq and arrive independently.

        A row is passed to ``step`` only once every log has reached its seq or, if the arrivals are
        ``complete``, has been fully read. Until then the row is buffered in ``<name>_waiting``.
        Pending rows are counted in ``<name>_backlog`` and reported with a ``RowsHeldBack``.
        """
        pending_table = f"{self._name}_waiting"
        backlog_table = f"{self._name}_backlog"
        mark_keys = {log: f"{self._name}.{log}" for log in self._logs}
        is_complete = self._arrivals.complete
        end_seqs = (
            self._newest(self._tagged(self._arrivals.read_all)) if is_complete else {}
        )

        def stage_batch(forum: Dataset, batch_df: DataFrame) -> Dataset:
            latest_seqs = {
                log: max(seq, forum.marks.get(mark_keys[log], seq))
                for log, seq in self._newest(batch_df).items()
            }
            unfinished_seqs = (
                seq for log, seq in latest_seqs.items() if seq != end_seqs.get(log)
            )
            watermark = min(unfinished_seqs, default=MAX_SEQ)
            is_ready = F.col("seq") <= watermark
            # Avoid reading and rewriting the pending rows until at least one of them is ready.
            flush = (
                forum.has(pending_table)
                and forum.marks.get(pending_table, MIN_SEQ) <= watermark
            )
            rows = (
                batch_df.unionByName(forum.table(pending_table)) if flush else batch_df
            )
            ready_dfs = (
                rows.filter(is_ready & (F.col("log") == log)).select(SCHEMAS[log].names)
                for log in self._logs
            )
            pending_rows = sanitize_log_rows(rows.filter(~is_ready))
            carryover = (
                [forum.table(backlog_table)]
                if forum.has(backlog_table) and not flush
                else []
            )
            write_op = replace if flush else append
            staged = step(forum, *ready_dfs).stage(
                [write_op(pending_table, pending_rows)]
            )
            # With no carryover, the table holds only these rows and is cheaper to read than the batch.
            rows_to_count = pending_rows if carryover else staged.table(pending_table)
            staged = staged.stage(
                [replace(backlog_table, _backlog(rows_to_count, *carryover))]
            )
            backlog = staged.table(backlog_table).collect()
            if self._arrivals.interval:
                _warn_about_backlog(backlog)
            marks = {mark_keys[log]: seq for log, seq in latest_seqs.items()}
            marks[pending_table] = min(
                (row.first_seq for row in backlog), default=MAX_SEQ
            )
            return staged.stage([], marks)

        tagged_df = self._tagged(self._arrivals.read)
        forum = self.run(stage_batch, tagged_df)
        if is_complete and not forum.table(pending_table).isEmpty():
            with scratch_scope():
                forum = stage_batch(
                    forum, empty_dataframe(self._spark, tagged_df.schema)
                ).commit()
        _warn_about_backlog(forum.table(backlog_table).collect())
        return forum

    def _tagged(self, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return union_all(
            read(self._spark, log).withColumn("log", F.lit(log)) for log in self._logs
        )

    def _newest(self, tagged_df: DataFrame) -> dict[str, int]:
        max_seqs = dict(tagged_df.groupBy("log").max("seq").collect())
        return {log: max_seqs.get(log, MIN_SEQ) for log in self._logs}


def _backlog(pending: DataFrame, *carryover: DataFrame) -> DataFrame:
    """Return the pending row count and the minimum pending seq for each ``log``."""
    counts = union_all(
        [
            pending.selectExpr("log", "1L AS waiting_rows", "seq AS first_seq"),
            *carryover,
        ]
    )
    return counts.groupBy("log").agg(
        F.sum("waiting_rows").alias("waiting_rows"),
        F.min("first_seq").alias("first_seq"),
    )


def _warn_about_backlog(backlog: Sequence[Row]) -> None:
    for log, count, first_seq in backlog:
        message = (
            f"{count} rows of {log}, from seq {first_seq} on, wait for another log"
        )
        warnings.warn(message, RowsHeldBack, stacklevel=2)
