"""Tests for table storage: commits, failed runs, reruns, loading and database round trips."""

from __future__ import annotations
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    create_dataframe,
    write_export,
)
from threadmill.jobs.deletions import delete_cascade, delete_users
from threadmill.jobs.requests import login_requests
from threadmill.jobs.sessions import delete_sessions
from threadmill.jobs.submissions import insert_users
from threadmill.jobs.votes import refresh_tallies, upsert_votes
from threadmill.plans.audits import check_foreign_keys
from threadmill.plans.scores import post_tallies
from threadmill.session import run_concurrently
from threadmill.sources import dataset, scratch
from threadmill.sources.changes import append, delete, replace, upsert
from threadmill.sources.dataset import Dataset
from threadmill.sources.ranges import POST_PARTITIONING
from threadmill.sources.scratch import materialize, scratch_scope


@pytest.fixture
def forum(spark, awkward, target):
    return Dataset.open(spark, awkward).continued_at(target)


def notes(spark, *rows):
    return create_dataframe(spark, "id long, note string", rows)


def input_directories(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_changes_apply_in_order(spark, forum):
    forum = forum.commit([append("notes", notes(spark, (1, "a"), (2, "b")))])
    initial_files = set(forum.table("notes").inputFiles())
    forum = forum.commit([upsert("notes", notes(spark, (2, "c"), (3, "d")), ["id"])])
    forum.commit(
        [delete("notes", spark.range(1, 2)), append("notes", notes(spark, (1, "e")))]
    )

    forum = Dataset.open(spark, forum.location)
    assert forum.version == 3
    assert row_multiset(forum.table("notes")) == row_multiset(
        [(1, "e"), (2, "c"), (3, "d")]
    )
    assert initial_files < set(forum.table("notes").inputFiles())


def test_compaction_merges_deltas_without_rewriting_base(spark, forum, monkeypatch):
    monkeypatch.setattr(dataset, "FOLDERS_PER_MERGE", 2)
    expected = {0: "base", 9: "base"}
    forum = forum.commit([append("notes", notes(spark, *expected.items()))])
    base_dirs = input_directories(forum.table("notes"))
    for batch in range(1, 7):
        upserted_row = (batch % 2, f"turn {batch}")
        appended_row = (10 + batch, "added")
        deleted_id = 8 + batch
        forum.commit(
            [
                upsert("notes", notes(spark, upserted_row), ["id"]),
                append("notes", notes(spark, appended_row)),
                delete("notes", spark.range(deleted_id, deleted_id + 1)),
            ]
        )
        forum = Dataset.open(spark, forum.location)
        expected.update([upserted_row, appended_row])
        expected.pop(deleted_id, None)
        assert row_multiset(forum.table("notes")) == row_multiset(expected.items())
        assert base_dirs < input_directories(forum.table("notes"))
        assert (
            len(input_directories(forum.table("notes")) - base_dirs)
            == 3 * batch.bit_count()
        )


def test_unaffected_vote_partitions_are_not_read_or_rewritten(spark, tmp_path, target):
    old_id, new_id, newest_id = 1, 2**20, 2**40

    def write_vote_export(*logged_post_ids):
        return write_export(
            tmp_path / f"export-{len(logged_post_ids)}",
            users=[{"id": 1}, {"id": 2}],
            posts=[{"id": post_id} for post_id in (old_id, new_id, newest_id)],
            votes=[
                {"user_id": 1, "post_id": post_id, "seq": 0}
                for post_id in (old_id, new_id)
            ],
            vote_log=[
                {"seq": seq, "user_id": 2, "post_id": post_id, "vote_direction": "1"}
                for seq, post_id in enumerate(logged_post_ids, 1)
            ],
            deletions=[{"seq": 9, "kind": "user", "user_id": 2}],
        )

    (unaffected_uri,) = (
        f
        for f in upsert_votes(spark, write_vote_export(), target).inputFiles()
        if "=0/" in f
    )
    file = Path(unaffected_uri.removeprefix("file://"))
    original_bytes = file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    file.write_bytes(b"unreadable")
    upsert_votes(spark, write_vote_export(new_id, newest_id), target)
    file.write_bytes(original_bytes)
    keys_df = Dataset.open(spark, target).votes.select("user_id", "post_id")
    assert row_multiset(keys_df) == row_multiset(
        [(1, old_id), (1, new_id), (2, new_id), (2, newest_id)]
    )

    delete_users(spark, write_vote_export(), target)
    votes_df = Dataset.open(spark, target).votes
    assert row_multiset(votes_df.select("user_id", "post_id")) == row_multiset(
        [(1, old_id), (1, new_id)]
    )
    assert unaffected_uri in votes_df.inputFiles()
    unused_dirs = [
        path.removeprefix("file:")
        for path in Dataset.open(spark, target).unused_folders()
    ]
    assert unused_dirs and not any(
        folder in file for folder in unused_dirs for file in votes_df.inputFiles()
    )


def test_sparse_ids_widen_partition_ranges(spark):
    dense_ids_df = spark.range(1000).toDF("post_id")
    assert POST_PARTITIONING.widened_for(dense_ids_df) == POST_PARTITIONING
    sparse_ids_df = dense_ids_df.select(F.xxhash64("post_id").alias("post_id"))
    assert (
        len(POST_PARTITIONING.widened_for(sparse_ids_df).touched_by(sparse_ids_df))
        <= 64
    )


def test_refresh_tallies_is_idempotent(spark, awkward, target):
    for _ in range(2):
        assert_matches_sql(
            refresh_tallies(spark, awkward, target), awkward, "refresh_tallies"
        )


def test_scan_count_does_not_grow_with_commits(spark, forum, capsys):
    expected, scan_counts = {}, []
    for batch in range(4):
        deleted_id = batch % 3
        upserted_rows = [((batch + offset) % 3, f"turn {batch}") for offset in (0, 1)]
        changes = [upsert("notes", notes(spark, *upserted_rows), ["id"])]
        forum = forum.commit(
            [*changes, delete("notes", spark.range(deleted_id, deleted_id + 1))]
        )
        expected.update(upserted_rows)
        del expected[deleted_id]
        assert row_multiset(forum.table("notes")) == row_multiset(expected.items())
        forum.table("notes").select("*").explain()
        scan_counts.append(capsys.readouterr().out.count("FileScan"))
    assert scan_counts[1] == scan_counts[-1]


def test_failed_commit_preserves_previous_version(spark, forum):
    forum = forum.commit([replace("pages", notes(spark, (1, "old")))])
    staged = forum.stage([replace("pages", notes(spark, (1, "new")))])
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("note")
    )
    with pytest.raises(Exception, match="disk full"):
        staged.commit([replace("index", failing_df)])
    assert row_multiset(
        Dataset.open(spark, forum.location).table("pages")
    ) == row_multiset([(1, "old")])
    assert row_multiset(spark.read.parquet(*forum.unused_folders())) == row_multiset(
        [(1, "new")]
    )


def test_existing_export_at_target_is_used_as_base(spark, awkward, tmp_path):
    export_path = write_export(
        tmp_path, sessions=[{"id": 1, "token": "never logged out"}]
    )
    assert row_multiset(delete_sessions(spark, awkward, export_path)) == row_multiset(
        [(1, None, "never logged out")]
    )
    assert Dataset.open(spark, export_path).unused_folders() == []


def test_conflicting_commit_fails(spark, forum):
    forum.commit([replace("pages", notes(spark, (1, "first")))])
    with pytest.raises(FileExistsError):
        forum.commit([replace("pages", notes(spark, (1, "second")))])


def test_deleted_ids_are_not_reused(spark, tmp_path, target):
    tables = {
        "users": [{"id": 7, "username": "Ann"}, {"id": 9, "username": "Bo"}],
        "deletions": [{"seq": 1, "kind": "user", "user_id": 9}],
        "submissions": [{"seq": 2, "kind": "user", "username": "BO"}],
    }
    after_delete_path = str(tmp_path / "deleted")
    delete_users(spark, write_export(tmp_path / "export", **tables), after_delete_path)
    (inserted,) = insert_users(spark, after_delete_path, target).collect()
    assert (inserted.outcome, inserted.id) == ("accepted", 10)


def test_stale_deletion_does_not_delete_new_user_with_same_id(spark, tmp_path, target):
    export_path = write_export(
        tmp_path / "export",
        deletions=[{"seq": 1, "kind": "user", "user_id": 1}],
        submissions=[{"seq": 2, "kind": "user", "username": "Ann"}],
    )
    for job in (delete_users, insert_users, delete_users):
        job(spark, export_path, target)
    assert row_multiset(
        Dataset.open(spark, target).users.select("id", "username")
    ) == row_multiset([(1, "Ann")])


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert not any(Path(file.removeprefix("file://")).exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_checkpoint_folder(mock_spark) == "hdfs:///shared"
