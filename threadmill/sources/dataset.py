"""Versioned Parquet tables at one location, with atomic multi-table commits.

A location is either a plain export, with one ``NAME.parquet`` per table, or a versioned dataset
that jobs have committed to::

    _commits/7.json       manifest of each table's folders in version 7
    posts/1-<unique>/     immutable Parquet files
    posts/7-<unique>/
    votes/7-<unique>/key_range=3/

A commit writes new folders and then creates the next numbered manifest. Nothing is overwritten,
so an interrupted run leaves the previous version intact and readable.

Range-partitioned tables use copy-on-write: the partitions affected by a change are rewritten.
Other tables use merge-on-read: changed rows go to a delta folder, which readers apply. Neither
strategy depends on the batch size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.forum import Forum, get_max_id
from threadmill.frames import empty_dataframe, union_all
from threadmill.schema import SCHEMAS, TABLES
from threadmill.session import (
    SPLIT_SKEWED_JOINS,
    map_concurrently,
    apply_default_settings,
    run_concurrently,
)
from threadmill.sources import files
from threadmill.sources.changes import (
    Change,
    apply_changes,
    apply_changes_prefiltered,
    assign_steps,
    replace,
    rewrite,
    drop_superseded_rows,
)
from threadmill.sources.ranges import (
    RANGE_COLUMN,
    RangePartitioning,
    parse_range_partition,
)
from threadmill.sources.scratch import new_scratch_folder

# Tiered compaction merges this many delta folders into one at each level. The folder count grows
# logarithmically with the number of changes, and the table's base is never rewritten.
FOLDERS_PER_MERGE = 16

# When a range partition is rewritten, files below this size are compacted with the changed rows.
SMALL_FILE_BYTES = 4 * 2**20

_ID_KEYED_TABLES = {name for name, table in TABLES.items() if table.key == ("id",)}


@dataclass(frozen=True)
class _TablePart:
    """The folders that hold a table's base rows, or all of its deltas of one change type."""

    folders: list[str]
    schema: dict
    key: list[str] = field(default_factory=list)
    adds: bool = True
    merged: int = 0

    @property
    def changes(self) -> int:
        """The folder count, including the ``merged`` folders eliminated by compaction."""
        return len(self.folders) + self.merged


@dataclass(frozen=True)
class _StoredTable:
    """A table's parts, base first. ``home`` is set while they are stored in another dataset."""

    parts: list[_TablePart]
    changed_in: int = 0
    home: str | None = None
    ranges: dict | None = None


class Dataset(Forum):
    """A snapshot of the tables at a location, as of one version.

    ``marks`` are checkpoint offsets that jobs commit with their changes to track where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        version: int,
        tables: Mapping[str, _StoredTable],
        last_ids: Mapping[str, int],
        marks: Mapping[str, int],
    ) -> None:
        super().__init__({}, last_ids)
        self.spark = spark
        self.location = location
        self.version = version
        self.marks = dict(marks)
        self._tables = dict(tables)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Dataset:
        """Open the latest version at ``location``. A plain export is version 0."""
        apply_default_settings(spark, SPLIT_SKEWED_JOINS)
        location = files.qualify_path(spark, location)
        version = _find_latest_version(spark, location)
        if version == 0:
            exported_tables = {
                name: _StoredTable(
                    [_TablePart([f"{name}.parquet"], schema.jsonValue())]
                )
                for name, schema in SCHEMAS.items()
            }
            return cls(spark, location, 0, exported_tables, {}, {})
        manifest = json.loads(
            files.read_text(spark, _get_commit_path(location, version))
        )
        tables = {
            name: _StoredTable(
                **{**table, "parts": [_TablePart(**part) for part in table["parts"]]}
            )
            for name, table in manifest["tables"].items()
        }
        return cls(
            spark, location, version, tables, manifest["last_ids"], manifest["marks"]
        )

    @classmethod
    def new(
        cls, spark: SparkSession, target: str | None, overwrite: bool = False
    ) -> Dataset:
        """Create a dataset at ``target`` like ``blank_at``, but with empty logs and dictionary."""
        target_dataset = cls.open(spark, target or new_scratch_folder(spark).location)
        auxiliary_names = (name for name in SCHEMAS if name not in TABLES)
        initial_changes = (
            replace(name, empty_dataframe(spark, SCHEMAS[name]))
            for name in auxiliary_names
        )
        return target_dataset._emptied({}, overwrite).stage(initial_changes)

    def continued_at(self, target: str | None) -> Dataset:
        """Open the dataset at ``target``, or shallow-clone this one if none exists there.

        A cloned table is read from its source until a commit changes it and writes it to ``target``.
        """
        target_dataset = self._at(target)
        if target_dataset._exists():
            return target_dataset
        return Dataset(
            self.spark,
            target_dataset.location,
            0,
            self._lent(self._tables),
            self._last_ids,
            {},
        )

    def blank_at(self, target: str | None, overwrite: bool = False) -> Dataset:
        """Create an empty dataset at ``target`` that shares only this one's logs and dictionary.

        ``target`` must not already contain a dataset, unless ``overwrite`` is set.
        """
        shared_tables = self._lent(name for name in SCHEMAS if name not in TABLES)
        return self._at(target)._emptied(shared_tables, overwrite)

    def _emptied(
        self, shared_tables: Mapping[str, _StoredTable], overwrite: bool
    ) -> Dataset:
        if self._exists() and not overwrite:
            raise FileExistsError(f"{self.location} already holds a data set")
        return Dataset(self.spark, self.location, self.version, shared_tables, {}, {})

    def _lent(self, names: Iterable[str]) -> dict[str, _StoredTable]:
        """Return table references for another dataset, rebased so the current version is 0."""
        tables = {name: self._tables[name] for name in names}
        return {
            name: _StoredTable(
                table.parts,
                table.changed_in - self.version,
                table.home or self.location,
            )
            for name, table in tables.items()
        }

    def _at(self, target: str | None) -> Dataset:
        return Dataset.open(
            self.spark, target or new_scratch_folder(self.spark).location
        )

    def _exists(self) -> bool:
        export_paths = (f"{self.location}/{name}.parquet" for name in TABLES)
        return self.version > 0 or any(
            files.exists(self.spark, path) for path in export_paths
        )

    @property
    def own_tables(self) -> list[str]:
        """The names of the tables that have been committed to this location."""
        return [
            name
            for name, table in self._tables.items()
            if not table.home and table.parts[-1].folders != [f"{name}.parquet"]
        ]

    @property
    def fragmented_tables(self) -> list[str]:
        """The names of the tables that have accumulated deltas since their last full write."""
        return [name for name, table in self._tables.items() if len(table.parts) > 1]

    def unused_folders(self) -> list[str]:
        """List folders from older versions or interrupted runs that this version does not use."""
        unused = []
        for name in self.own_tables:
            referenced = {
                folder for part in self._tables[name].parts for folder in part.folders
            }
            parents = {
                name,
                *(folder.rpartition("/")[0] for folder in referenced if "/" in folder),
            }
            existing = {
                folder for parent in parents for folder in self._folders_in(parent)
            }
            unused += sorted(existing - referenced - parents)
        return [f"{self.location}/{folder}" for folder in unused]

    def _folders_in(self, parent: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.location}/{parent}")
        return [f"{parent}/{name}" for name in names if not name.startswith(("_", "."))]

    def adopt(self, names: Iterable[str]) -> list[Change]:
        """Return changes that copy any externally stored tables in ``names`` to this location."""
        return [
            rewrite(name, self.table(name)) for name in names if self._tables[name].home
        ]

    def has(self, name: str) -> bool:
        return name in self._tables

    def is_current(self, name: str, inputs: Iterable[str]) -> bool:
        """Return whether a derived table exists and is at least as recent as all its ``inputs``."""
        return self.has(name) and all(
            self._tables[table].changed_in <= self._tables[name].changed_in
            for table in inputs
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if not self.has(name):
            raise KeyError(f"{self.location} has no table {name}")
        if name not in self._frames:
            (base, *deltas), source_location = (
                self._tables[name].parts,
                self._tables[name].home,
            )
            changes = [
                Change(name, self._read(p, source_location), tuple(p.key), p.adds)
                for p in deltas
            ]
            self._frames[name] = apply_changes(
                self._read(base, source_location), changes
            )
        return self._frames[name]

    def table_around(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the partitions covering ``rows``, or the full table if it is not range-partitioned."""
        ranges = self._tables[name].ranges
        return (
            self._within(name, RangePartitioning(**ranges).touched_by(rows))
            if ranges
            else self.table(name)
        )

    def _within(self, name: str, partition_ids: set[int]) -> DataFrame:
        (part,), source_location = self._tables[name].parts, self._tables[name].home
        folders = [
            folder
            for folder in part.folders
            if parse_range_partition(folder) in partition_ids
        ]
        return self._read(_TablePart(folders, part.schema), source_location)

    def verify(self, name: str) -> None:
        """Raise if a declared column is missing from the table's files or has the wrong type."""
        stored_table = self._tables[name]
        if not (paths := self._paths(stored_table.parts[0], stored_table.home)):
            return
        actual_types = dict(
            self.spark.read.option("mergeSchema", True).parquet(*paths).dtypes
        )
        for column in SCHEMAS[name]:
            declared = column.dataType.simpleString()
            if (actual := actual_types.get(column.name, "missing")) != declared:
                raise ValueError(
                    f"{name}.{column.name} should be {declared} but is {actual}"
                )

    def stage(
        self, changes: Iterable[Change], marks: Mapping[str, int] | None = None
    ) -> Dataset:
        """Write ``changes`` and return the updated dataset. Other readers see them after a commit."""
        changes_by_table: dict[str, list[Change]] = {}
        for change in changes:
            changes_by_table.setdefault(change.table, []).append(change)
        tables = dict(self._tables)
        last_ids = dict(self._last_ids)

        def write_table(name: str) -> None:
            has_data_changes = any(
                change.alters_rows for change in changes_by_table[name]
            )
            changed_in = (
                self.version + 1 if has_data_changes else tables[name].changed_in
            )
            parts, ranges = self._layout_after(name, changes_by_table[name])
            tables[name] = _StoredTable(
                parts, changed_in, ranges=ranges and asdict(ranges)
            )

        def update_last_id(name: str) -> None:
            last_ids[name] = self._last_id_after(name, changes_by_table[name])

        run_concurrently(
            self.spark,
            *(partial(write_table, name) for name in changes_by_table),
            *(
                partial(update_last_id, name)
                for name in changes_by_table
                if name in _ID_KEYED_TABLES
            ),
        )
        marks = {**self.marks, **(marks or {})}
        return Dataset(self.spark, self.location, self.version, tables, last_ids, marks)

    def commit(
        self, changes: Iterable[Change] = (), marks: Mapping[str, int] | None = None
    ) -> Dataset:
        """Atomically commit ``changes`` and all staged changes as the next version."""
        staged = self.stage(changes, marks)
        manifest = {
            "tables": staged._tables,
            "last_ids": staged._last_ids,
            "marks": staged.marks,
        }
        version = self.version + 1
        manifest_json = json.dumps(manifest, default=asdict)
        files.create_text(
            self.spark, _get_commit_path(self.location, version), manifest_json
        )
        return Dataset(self.spark, self.location, version, **manifest)

    def _layout_after(
        self, name: str, changes: list[Change]
    ) -> tuple[list[_TablePart], RangePartitioning | None]:
        """Write incrementally if the table is stored here in the required layout, else in full."""
        stored_table = self._tables.get(name)
        ranges = (
            RangePartitioning(**stored_table.ranges)
            if stored_table and stored_table.ranges
            else None
        )
        requested_ranges = next(
            (change.ranges for change in changes if change.ranges), None
        )
        if (
            stored_table
            and not stored_table.home
            and not any(change.replaces for change in changes)
        ):
            if ranges:
                return [self._replace_ranges(name, changes, ranges)], ranges
            if not requested_ranges:
                return self._add_changes(stored_table.parts, changes), None
        if stored_table:
            changes = [replace(name, self.table(name)), *changes]
        base_index = max(
            (index for index, change in enumerate(changes) if change.replaces),
            default=0,
        )
        base, *deltas = changes[base_index:]
        if not base.adds:
            raise KeyError(f"{self.location} has no table {name}")
        if requested_ranges and not ranges:
            ranges = requested_ranges.widened_for(
                union_all(c.rows for c in changes[base_index:] if c.adds)
            )
        if ranges:
            rows = union_all(apply_changes_prefiltered(base.rows, assign_steps(deltas)))
        else:
            rows = apply_changes(base.rows, assign_steps(deltas))
        return [self._write(replace(name, rows, base.partition_by), ranges)], ranges

    def _replace_ranges(
        self, name: str, changes: list[Change], ranges: RangePartitioning
    ) -> _TablePart:
        affected_dfs = (
            (
                change.rows
                if ranges.column in change.rows.columns
                else self.table(name).join(change.rows, list(change.key), "left_semi")
            )
            for change in changes
        )
        affected_partitions = ranges.touched_by(union_all(affected_dfs))
        existing_df, (part,) = (
            self._within(name, affected_partitions),
            self._tables[name].parts,
        )
        changed_df, unchanged_df = apply_changes_prefiltered(
            existing_df, assign_steps(changes)
        )
        file_size = (
            F.col("_metadata.file_size") if existing_df.inputFiles() else F.lit(0)
        )
        compaction_df = changed_df.unionByName(
            unchanged_df.filter(file_size < SMALL_FILE_BYTES)
        )
        prepartitioned_df = unchanged_df.filter(file_size >= SMALL_FILE_BYTES)
        new_part = self._write(replace(name, compaction_df), ranges, prepartitioned_df)
        unaffected_folders = [
            folder
            for folder in part.folders
            if parse_range_partition(folder) not in affected_partitions
        ]
        return _TablePart(unaffected_folders + new_part.folders, part.schema)

    def _add_changes(
        self, parts: list[_TablePart], changes: list[Change]
    ) -> list[_TablePart]:
        """Append deltas to one part per change type, so each type is read in a single scan."""
        base, *deltas = parts
        parts_by_type = {(part.adds, *part.key): part for part in deltas}
        sequenced_changes = assign_steps(changes, sum(part.changes for part in parts))
        for new in map_concurrently(self.spark, self._write, sequenced_changes):
            if old := parts_by_type.get(change_type := (new.adds, *new.key)):
                new = _TablePart(
                    old.folders + new.folders, new.schema, new.key, new.adds, old.merged
                )
            parts_by_type[change_type] = self._merge_newest(changes[0].table, new)
        return [base, *parts_by_type.values()]

    def _merge_newest(self, name: str, part: _TablePart) -> _TablePart:
        """Compact full tiers of delta folders, dropping rows superseded by later upserts."""
        num_to_merge, count = 1, part.changes
        while count % FOLDERS_PER_MERGE == 0:
            num_to_merge = num_to_merge + FOLDERS_PER_MERGE - 1
            count = count // FOLDERS_PER_MERGE
        if num_to_merge == 1:
            return part
        rows = self._read(_TablePart(part.folders[-num_to_merge:], part.schema))
        rows = (
            drop_superseded_rows(rows, Change(name, rows, tuple(part.key)))
            if part.key
            else rows
        )
        folders = part.folders[:-num_to_merge] + self._write(Change(name, rows)).folders
        return _TablePart(
            folders, part.schema, part.key, part.adds, part.merged + num_to_merge - 1
        )

    def _write(
        self,
        change: Change,
        ranges: RangePartitioning | None = None,
        prepartitioned_df: DataFrame | None = None,
    ) -> _TablePart:
        """Write ``change`` to a new folder.

        ``prepartitioned_df`` holds extra rows already partitioned by ``ranges``, which need no shuffle.
        """
        folder = f"{change.table}/{self.version + 1}-{files.unique_name()}"
        rows = change.rows
        schema = rows.schema.toNullable().jsonValue()
        partition_cols = change.partition_by
        if ranges:
            partitioned_df = rows.withColumn(RANGE_COLUMN, ranges.number(rows)).hint(
                "rebalance", RANGE_COLUMN
            )
            if prepartitioned_df is not None:
                partitioned_df = partitioned_df.unionByName(
                    prepartitioned_df.withColumn(
                        RANGE_COLUMN, ranges.number(prepartitioned_df)
                    )
                )
            rows = partitioned_df.sortWithinPartitions(RANGE_COLUMN, ranges.column)
            partition_cols = [RANGE_COLUMN]
        rows.write.partitionBy(*partition_cols).parquet(f"{self.location}/{folder}")
        folders = self._folders_in(folder) if ranges else [folder]
        return _TablePart(folders, schema, list(change.key), change.adds)

    def _last_id_after(self, name: str, changes: list[Change]) -> int:
        max_ids = [
            get_max_id(change.ids_given)
            for change in changes
            if change.ids_given is not None
        ]
        max_ids.append(self.last_id(name) if self.has(name) else None)
        return max((value for value in max_ids if value is not None), default=0)

    def _paths(self, part: _TablePart, source_location: str | None) -> list[str]:
        return [
            f"{source_location or self.location}/{folder}" for folder in part.folders
        ]

    def _read(self, part: _TablePart, source_location: str | None = None) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        if not part.folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*self._paths(part, source_location))
            .to(schema)
        )


def _get_commit_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version}.json"


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search.

    Versions are contiguous, so there is no need to list every commit.
    """
    version, step = 0, 1
    while step:
        if files.exists(spark, _get_commit_path(location, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
