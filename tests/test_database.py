import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_scan_metrics, plan_of
from tests.support.tables import create_df, collect_sorted_rows, read_committed_rows
from tillhouse.model.table import (
    BIGINT,
    INT,
    TEXT,
    Field,
    Partitioning,
    SchemaMismatch,
    Table,
)
from tillhouse.sources.catalog import publish_namespace
from tillhouse.sources.database import Database, MissingTableError, WriteConflictError
from tillhouse.sources.scratch import pin, allocate_scratch_path, temporary_pins
from tillhouse.sources.threads import run_concurrently

NOTES = Table(
    "notes",
    (
        Field("id", BIGINT, required=True),
        Field("text", TEXT),
        Field("stars", INT, default=3),
    ),
    key="id",
)
TAGS = replace(NOTES, name="tags")
PARTITIONED_NOTES = replace(
    NOTES, partitioning=Partitioning("ten", INT, "id", lambda key: (key / 10).cast(INT))
)


@pytest.fixture
def database(spark, target):
    return Database(spark, target)


def ids(spark, *values):
    return create_df(spark, "id long", [(value,) for value in values]).coalesce(1)


def test_append_defaults_missing_columns_and_preserves_explicit_nulls(spark, database):
    database.append(NOTES, ids(spark, 1))
    database.append(
        NOTES, create_df(spark, "stars int, id int, other int", [(None, 2, 9)])
    )
    assert collect_sorted_rows(database.read(NOTES)) == [(1, None, 3), (2, None, None)]
    assert database.read(NOTES).schema == NOTES.schema


def test_append_rejects_missing_required_column(spark, database):
    with pytest.raises(SchemaMismatch, match="requires the column id"):
        database.append(NOTES, create_df(spark, "text string", [("a",)]))


def test_read_raises_until_table_is_created(database):
    with pytest.raises(MissingTableError):
        database.read(NOTES)
    database.create(NOTES, TAGS)
    assert database.row_counts(NOTES, TAGS) == {"notes": 0, "tags": 0}


def test_table_can_be_overwritten_from_itself(spark, database):
    original_df = database.replace(NOTES, ids(spark, 1, 2))
    database.replace(NOTES, database.read(NOTES).filter("id > 1"))
    assert collect_sorted_rows(database.read(NOTES), "id") == [(2,)]
    assert collect_sorted_rows(original_df, "id") == [(1,), (2,)]


def test_writes_become_visible_atomically_on_commit(spark, database, target):
    database.create(NOTES, TAGS)
    with database.begin() as txn:
        txn.append_each({NOTES: ids(spark, 1), TAGS: ids(spark, 2)})
        assert collect_sorted_rows(txn.read(NOTES), "id") == [(1,)]
        assert (
            read_committed_rows(spark, target, NOTES)
            == read_committed_rows(spark, target, TAGS)
            == []
        )
    assert read_committed_rows(spark, target, NOTES, "id") + read_committed_rows(
        spark, target, TAGS, "id"
    ) == [(1,), (2,)]


def test_failed_write_rolls_back_transaction(spark, database, target):
    database.replace(NOTES, ids(spark, 1))
    with pytest.raises(Exception, match="broken input"), database.begin() as txn:
        txn.replace(NOTES, ids(spark, 2))
        txn.append(
            TAGS, ids(spark, 3).withColumn("text", F.raise_error("broken input"))
        )
    assert read_committed_rows(spark, target, NOTES, "id") == [(1,)]
    assert not database.exists(TAGS)


def test_stale_writer_raises_conflict_until_refreshed(spark, database, target):
    Database(spark, target).append(NOTES, ids(spark, 1))
    with pytest.raises(WriteConflictError):
        database.append(NOTES, ids(spark, 2))
    database.refresh()
    database.append(NOTES, ids(spark, 3))
    assert read_committed_rows(spark, target, NOTES, "id") == [(1,), (3,)]


def test_writing_to_copy_leaves_source_unchanged(spark, database, tmp_path):
    database.append(NOTES, ids(spark, 1))
    copy_path = str(tmp_path / "a copy")
    database.open_target(copy_path, copies=[NOTES]).append(NOTES, ids(spark, 2))
    reopened_db = database.open_target(copy_path, copies=[NOTES])
    assert collect_sorted_rows(reopened_db.read(NOTES), "id") == [(1,), (2,)]
    assert collect_sorted_rows(database.read(NOTES), "id") == [(1,)]


def test_copy_preserves_columns_missing_from_some_writes(spark, database):
    notes_with_author = NOTES.extended(Field("author", TEXT))
    database.append(notes_with_author, ids(spark, 1).withColumn("author", F.lit("Ada")))
    database.append(NOTES, ids(spark, 2))
    target_db = database.open_target(None, copies=[NOTES])
    assert collect_sorted_rows(target_db.read(notes_with_author), "id", "author") == [
        (1, "Ada"),
        (2, None),
    ]


def test_target_reads_from_source_until_table_is_overwritten(spark, database):
    database.append(NOTES, ids(spark, 1, 2))
    target = database.open_target(None, reads=[NOTES])
    assert target.locations(NOTES) == database.locations(NOTES) and not target.holds(
        NOTES
    )
    with pytest.raises(MissingTableError):
        target.append(NOTES, ids(spark, 3))
    target.replace(NOTES, target.read(NOTES).filter("id > 1"))
    assert collect_sorted_rows(target.read(NOTES), "id") == [(2,)]


def test_split_routes_rows_to_two_tables(spark, database):
    for values, expected_rejected in (((1, 2, 3), [(3,)]), ((1, 2), [])):
        with database.begin() as txn:
            txn.split(ids(spark, *values), F.col("id") > 2, NOTES, TAGS)
        database.append(NOTES, ids(spark, 9))
        assert collect_sorted_rows(database.read(NOTES), "id") == [(1,), (2,), (9,)]
        assert collect_sorted_rows(database.read(TAGS), "id") == expected_rejected


def test_write_invalidates_cached_max_key(spark, database):
    with database.begin() as txn:
        txn.append(NOTES, ids(spark, 1))
        txn.note_highest_key(NOTES, 1)
    database.append(NOTES, ids(spark, 5))
    assert database.highest_key(NOTES) == 5


def test_append_rejects_column_type_change(spark, database):
    database.create(NOTES)
    with pytest.raises(SchemaMismatch):
        database.append(Table("notes", (Field("id", TEXT),)), ids(spark, 1))


@pytest.mark.parametrize(
    "schema", ["id long, text string", "id int, text string, stars int"]
)
def test_verify_rejects_mismatched_schema(spark, database, target, schema):
    create_df(spark, schema, [(1, "a", 2)]).write.parquet(f"{target}/notes.parquet")
    with pytest.raises(SchemaMismatch):
        database.verify(NOTES)


def test_range_read_prunes_partitions_across_appends(spark, database):
    database.append(PARTITIONED_NOTES, ids(spark, 1, 11, 12, 21))
    database.append(PARTITIONED_NOTES, ids(spark))
    database.append(PARTITIONED_NOTES, ids(spark, 2, 13, 31))
    result_df = database.read_between(PARTITIONED_NOTES, F.lit(12), F.lit(19))
    assert get_scan_metrics(result_df)[0] == 2
    assert collect_sorted_rows(result_df) == [(12, None, 3), (13, None, 3)]


def test_partitioned_appends_extend_unpartitioned_table(spark, database, target):
    NOTES.conform(ids(spark, 5, 15)).write.parquet(f"{target}/notes.parquet")
    database.append(PARTITIONED_NOTES, ids(spark, 16, 26))
    target_db = database.open_target(None, copies=[PARTITIONED_NOTES])
    target_db.append(PARTITIONED_NOTES, ids(spark, 17))
    assert collect_sorted_rows(
        target_db.read_between(PARTITIONED_NOTES, F.lit(10), F.lit(19)), "id"
    ) == [(15,), (16,), (17,)]


def test_externally_partitioned_table_supports_read_and_append(spark, database, target):
    NOTES.conform(ids(spark, 1, 2)).write.partitionBy("id").parquet(
        f"{target}/notes.parquet"
    )
    database.append(NOTES, ids(spark, 3))
    assert collect_sorted_rows(database.read(NOTES)) == [
        (1, None, 3),
        (2, None, 3),
        (3, None, 3),
    ]


def test_read_for_lookup_broadcasts_only_small_tables(
    spark, database, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    database.append(NOTES, ids(spark, 1))
    assert "Broadcast" in plan_of(
        spark.range(9).join(database.read_for_lookup(NOTES), "id")
    )
    monkeypatch.setattr("tillhouse.sources.database.BROADCAST_BYTES", 10)
    assert "Broadcast" not in plan_of(
        spark.range(9).join(database.read_for_lookup(NOTES), "id")
    )


def test_compaction_rewrites_rows_to_one_file_in_new_directory(spark, database):
    for value in range(3):
        database.append(NOTES, ids(spark, value))
    old_locations = database.locations(NOTES)
    database.compact(NOTES)
    assert collect_sorted_rows(database.read(NOTES), "id") == [(0,), (1,), (2,)]
    assert len(database.read(NOTES).inputFiles()) == 1
    assert not set(database.locations(NOTES)) & set(old_locations)


def test_published_namespace_is_queryable_from_sql(spark, database):
    database.create(TAGS)
    for value in (1, 2):
        database.append(NOTES, ids(spark, value))
        publish_namespace(database, "desk", [NOTES, TAGS])
    assert collect_sorted_rows(spark.sql("SELECT id FROM desk.notes")) == [(1,), (2,)]
    assert spark.table("desk.tags").dtypes == spark.table("desk.notes").dtypes


def test_pin_materializes_stable_rows_in_checkpoint_dir(spark):
    pinned_df = pin(spark.range(50).select(F.uuid().alias("token")))
    assert collect_sorted_rows(pinned_df) == collect_sorted_rows(
        pinned_df.repartition(3)
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in pinned_df.inputFiles()
    )


def test_only_temporary_pins_are_removed(spark):
    retained_files = pin(spark.range(1)).inputFiles()
    with temporary_pins() as pin_and_retain:
        temp_files = run_concurrently(spark, lambda: pin(spark.range(1)))[
            0
        ].inputFiles()
        retained_files += pin_and_retain(spark.range(1)).inputFiles()
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert all(Path(urlparse(file).path).exists() for file in retained_files)


def test_application_removes_only_its_own_scratch_files_on_exit(tmp_path):
    (tmp_path / "theirs.parquet").touch()
    script = f"""
from tillhouse.session import session_builder
from tillhouse.sources.scratch import pin
builder = session_builder().master("local[1]").config("spark.checkpoint.dir", "{tmp_path}")
with builder.getOrCreate() as spark:
    assert pin(spark.range(1)).inputFiles()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    assert [file.name for file in tmp_path.rglob("*.parquet")] == ["theirs.parquet"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        applicationId="app", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
