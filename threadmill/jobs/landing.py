"""Ingestion of raw request log files into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from threadmill.frames import empty_dataframe
from threadmill.schema import BIGINT, LOGS, TEXT, build_schema
from threadmill.sources import files
from threadmill.sources.scratch import materialize, scratch_scope

_REQUEST_SCHEMA = LOGS["request_log"]
_LINE_SCHEMA = StructType([*_REQUEST_SCHEMA, *build_schema(unparsed=TEXT)])
_LANDED_SCHEMA = StructType([*_REQUEST_SCHEMA, *build_schema(day=DateType())])
_QUARANTINE_SCHEMA = build_schema(file=TEXT, line=TEXT, copies=BIGINT)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``request``, keeping its ``file`` and, if malformed, the raw ``line``."""
    request = F.from_json(
        "value", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    not_null_checks = (
        f"request.{column} IS NOT NULL" for column in ("seq", "ts", "method", "path")
    )
    is_valid = " AND ".join(["request.unparsed IS NULL", *not_null_checks])
    return lines.select(
        "value", "_metadata.file_path", request.alias("request")
    ).selectExpr(
        f"IF({is_valid}, request, NULL) AS request",
        "file_path AS file",
        f"IF({is_valid}, NULL, value) AS line",
    )


def land_request_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest the JSON Lines files at ``source``, partitioned by day, and return a daily summary.

    Requests are written once per ``seq`` to ``target/request_log.parquet``, where queries read them.
    Malformed lines are quarantined in ``target/unreadable_lines.parquet``. Existing data is skipped
    row by row, so the job is idempotent even after a partial write.
    """
    table_path = f"{target}/request_log.parquet"
    quarantine_path = f"{target}/unreadable_lines.parquet"
    with scratch_scope():
        parsed = materialize(_parse_lines(spark.read.text(source)))
        _append_new_requests(
            parsed.filter("line IS NULL").select("request.*").drop("unparsed"),
            table_path,
        )
        _quarantine_lines(parsed.filter("line IS NOT NULL"), quarantine_path)
    return _summarize_landing(
        _read(spark, table_path, _LANDED_SCHEMA),
        _read(spark, quarantine_path, _QUARANTINE_SCHEMA),
    )


def _append_new_requests(requests: DataFrame, path: str) -> None:
    batch = requests.withColumn("day", F.col("ts").cast("date"))
    first_day, last_day = batch.agg(F.min("day"), F.max("day")).first()
    existing = _read(requests.sparkSession, path, _LANDED_SCHEMA)
    existing_in_range = existing.filter(F.col("day").between(first_day, last_day))
    new_requests = batch.distinct().join(existing_in_range, "seq", "left_anti")
    new_requests.hint("rebalance", "day").write.mode("append").partitionBy(
        "day"
    ).parquet(path)


def _quarantine_lines(lines: DataFrame, path: str) -> None:
    line_counts = lines.groupBy("file", "line").agg(F.count("*").alias("copies"))
    existing = _read(lines.sparkSession, path, _QUARANTINE_SCHEMA)
    line_counts.join(existing, ["file", "line"], "left_anti").write.mode(
        "append"
    ).parquet(path)


def _summarize_landing(landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    daily_summary = landed.groupBy(F.col("day").cast("string").alias("bucket")).agg(
        F.count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("cookie").alias("cookie_count"),
        F.expr("coalesce(sum(length(body)), 0) AS body_length"),
    )
    quarantine_group = quarantined.groupBy(F.lit("quarantine").alias("bucket"))
    return daily_summary.unionByName(
        quarantine_group.agg(F.sum("copies").alias("row_count")),
        allowMissingColumns=True,
    )
