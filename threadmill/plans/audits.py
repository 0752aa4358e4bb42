"""Read-only data quality reports on violations of the forum's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.forum import Forum
from threadmill.frames import union_all
from threadmill.operators.constraints import with_outcome
from threadmill.operators.inserts import filter_by_kind
from threadmill.operators.names import with_name_owner
from threadmill.operators.votes import validate_votes
from threadmill.schema import TABLES_BY_KIND, TABLES, Table
from threadmill.sources.dataset import Dataset


def check_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report not-null and maximum length violations per submission and column."""
    checks = [
        _build_column_check(kind, table, column)
        for kind, table in TABLES_BY_KIND.items()
        for column in table.limits
    ]
    submissions = Dataset.open(spark, source).table("submissions")
    check_results = submissions.select("seq", F.inline(F.array(*checks)))
    return check_results.filter("reason IS NOT NULL").distinct()


def _build_column_check(kind: str, table: Table, column: str) -> Column:
    max_length = table.limits[column]
    is_required = column == table.unique_name
    return F.expr(f"""struct(
            '{column}' AS column_name,
            kind,
            CASE WHEN kind != '{kind}' THEN NULL
                 WHEN {is_required} AND {column} IS NULL THEN 'missing_value'
                 WHEN length({column}) > {max_length} THEN 'too_long' END AS reason,
            length({column}) AS actual_length,
            {max_length} AS max_length
        )""")


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report submitted user and community names that are already taken, with their owners."""
    forum = Dataset.open(spark, source)
    return union_all(
        _find_name_conflicts(forum, kind)
        for kind in TABLES_BY_KIND
        if TABLES_BY_KIND[kind].unique_name
    )


def _find_name_conflicts(forum: Forum, kind: str) -> DataFrame:
    table = TABLES_BY_KIND[kind]
    submissions = filter_by_kind(forum.table("submissions"), kind)
    requested = submissions.selectExpr(
        "seq", "kind", f"{table.unique_name} AS wanted_name"
    ).distinct()
    # A null seq sorts first, so existing owners take precedence over submissions.
    existing = forum.table(table.name).selectExpr(
        "struct(bigint(NULL) AS seq, id) AS id", f"{table.unique_name} AS name"
    )
    incoming = requested.selectExpr(
        "struct(seq, bigint(NULL) AS id) AS id", "wanted_name AS name"
    )
    resolved = with_name_owner(
        requested, "wanted_name", existing.unionByName(incoming), "name"
    )
    return resolved.filter(
        "holder IS NOT NULL AND NOT seq <=> holder.id.seq"
    ).selectExpr(
        *requested.columns,
        "holder.name AS holder_name",
        "holder.id.id AS holder_id",
        "holder.id.seq AS holder_seq",
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and dangling references for each foreign key."""
    forum = Dataset.open(spark, source)
    return union_all(
        _audit_foreign_key(forum, table, column)
        for table in TABLES.values()
        for column in table.parents
    )


def _audit_foreign_key(forum: Forum, child: Table, column: str) -> DataFrame:
    parent = child.parents[column]
    key_counts = forum.table(child.name).groupBy(F.col(column).alias("named")).count()
    joined = key_counts.join(
        forum.table(parent).select("id"), F.expr("named = id"), "left"
    )
    return joined.withColumn(
        "missing", F.expr("IF(id IS NULL, named, NULL)")
    ).selectExpr(
        f"'{child.name}' AS child_table",
        f"'{column}' AS child_column",
        f"'{parent}' AS parent_table",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE named IS NULL), 0) AS null_count",
        "coalesce(sum(count) FILTER (WHERE missing IS NOT NULL), 0) AS dangling_rows",
        "count(missing) AS missing_parents",
        "min(missing) AS least_missing_id",
    )


def check_votes(spark: SparkSession, source: str) -> DataFrame:
    """Return each logged vote with its parsed direction and validation outcome."""
    forum = Dataset.open(spark, source)
    validated = validate_votes(
        forum.table("vote_log").drop("ts"), forum.users, forum.posts
    )
    return with_outcome(validated, "valid").select(
        "seq", "user_id", "post_id", "direction", "outcome"
    )
