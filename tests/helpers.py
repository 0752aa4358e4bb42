"""Test helpers for moving small tables between Python, Parquet, Spark and DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from threadmill.schema import SCHEMAS, TABLES
from threadmill.sql import load_statements


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write an export and return its path. Omitted tables are empty; omitted columns are null."""
    for name in SCHEMAS:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def read_export(export_dir: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def create_dataframe(spark, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(export_dir, statement: str) -> list[tuple]:
    """Run a DuckDB statement against an export's tables and return the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset of tuples for unordered comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(df: DataFrame, export_dir, query_name: str) -> None:
    assert row_multiset(df) == row_multiset(
        run_sql(export_dir, load_statements()[query_name])
    )


def assert_same_tables(forum, reference_site) -> None:
    """Assert that the six stored tables contain exactly the rows of a ``ReferenceSite``."""
    for name in TABLES:
        assert row_multiset(forum.table(name)) == row_multiset(
            reference_site.rows(name)
        ), name


def spy_on(monkeypatch, module, function_name: str, measure) -> list:
    """Patch a module's function and return a list that records ``measure(result)`` per call."""
    original = getattr(module, function_name)
    measurements = []

    def spy(*args):
        result = original(*args)
        measurements.append(measure(result))
        return result

    monkeypatch.setattr(module, function_name, spy)
    return measurements


def _collect_stages(spark, action) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, context.dagScheduler().nextStageId())
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    ]


def measure_shuffle(spark, action) -> Counter:
    """Run ``action`` and return its shuffle write totals, keyed by ``rows`` and ``bytes``."""
    metrics = Counter()
    for stage in _collect_stages(spark, action):
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
    return metrics


def measure_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of rows Spark reads from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def rows_scanned(filtered: DataFrame) -> int:
    """Collect a filtered DataFrame and return the number of rows its file scan outputs."""
    filtered.collect()
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
