"""Tests for atomic table commits, version history and SQL catalog registration."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paystrata.operators.merge import insert_missing, replace_rows, upsert
from paystrata.plans.drills import run_with_injected_failure
from paystrata.schemas import SchemaError
from paystrata.sources.folders import Folder, clear_scratch, new_scratch_path
from paystrata.sources.warehouse import (
    MissingTableError,
    Table,
    WriteVerificationError,
    Warehouse,
)
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows

TABLE_SCHEMA = {"day": "date", "key": "string", "value": "int"}
MON, TUE, WED = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE_SCHEMA, values)


@pytest.fixture
def schema():
    return f"schema_{uuid.uuid4().hex}"


def test_overwrite_replaces_rows_schema_and_tags_but_not_history(
    spark, warehouse, rows
):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1)), tags={"old": 1})
    table.append(rows())
    table.overwrite(spark.range(3), tags={"new": 2})
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert table.tags == {"new": 2}
    assert collect_sorted_rows(
        table.history().filter("written_at IS NOT NULL").drop("written_at")
    ) == [
        (0, "overwrite", 1, 1),
        (1, "append", 0, 1),
        (2, "overwrite", 3, 3),
    ]


def test_table_can_be_overwritten_from_its_own_snapshot(warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert collect_sorted_rows(table.read()) == [(MON, "a", 2)]
    assert collect_sorted_rows(snapshot_df) == [(MON, "a", 1)]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1)))
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite(
            spark.range(100).filter("id < 99 OR raise_error('broken') IS NULL")
        )
    run_with_injected_failure(
        lambda target: target.table("t").overwrite(spark.range(5)), warehouse, "t"
    )
    assert collect_sorted_rows(table.read()) == [(MON, "a", 1)]
    assert table.current.version == 0
    assert len(table.unused_folders()) == 2


def test_write_with_row_count_mismatch_is_not_committed(spark, warehouse, monkeypatch):
    original_scan = Table._scan
    monkeypatch.setattr(Table, "_scan", lambda *args: original_scan(*args).limit(2))
    with pytest.raises(WriteVerificationError, match="wrote 3 rows, found 2"):
        warehouse.table("t").overwrite(spark.range(3))
    assert not warehouse.table("t").exists


def test_write_with_file_schema_mismatch_is_not_committed(
    spark, warehouse, rows, monkeypatch
):
    table = warehouse.table("t")
    table.overwrite(spark.range(1))
    original_store = table._store
    monkeypatch.setattr(
        table,
        "_store",
        lambda df, partition_col: original_store(df.drop("key"), partition_col),
    )
    with pytest.raises(WriteVerificationError, match="columns"):
        table.overwrite(rows((MON, "a", 1)))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_conflicting_concurrent_write_is_rejected(spark, warehouse, monkeypatch):
    table = warehouse.table("t")
    table.overwrite(spark.range(1))
    original_store = table._store

    def store_with_concurrent_append(*args):
        Warehouse(spark, warehouse.folder.root).table("t").append(spark.range(1, 2))
        return original_store(*args)

    monkeypatch.setattr(table, "_store", store_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_partitioned_table_rejects_null_partition_date(warehouse, rows):
    with pytest.raises(WriteVerificationError, match="no day"):
        warehouse.table("t").overwrite(rows((None, "a", 1)), "day")


def test_append_enforces_schema_but_ignores_column_order(warehouse, rows):
    table = warehouse.table("t").create(TABLE_SCHEMA)
    valid_df = rows((MON, "a", 1))
    wrong_type_df = valid_df.withColumn("value", F.lit("1"))
    for invalid_df in (
        valid_df.drop("key"),
        valid_df.withColumn("extra", F.lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(SchemaError):
            table.append(invalid_df)
    table.append(valid_df.select("value", "key", "day"))
    assert collect_sorted_rows(table.read()) == [(MON, "a", 1)]


def test_replace_rows_rewrites_only_partitions_with_deletes(warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1), (TUE, None, 2), (WED, "c", 3)), "day")
    unaffected_files = set(table.read([str(MON), str(WED)]).inputFiles())
    replace_rows(table, rows((TUE, None, 0)).select("day", "key"), rows((WED, "d", 4)))
    assert collect_sorted_rows(table.read()) == [
        (MON, "a", 1),
        (WED, "c", 3),
        (WED, "d", 4),
    ]
    assert unaffected_files < set(table.read().inputFiles())
    assert table.days_changed_since(0) == [str(TUE), str(WED)]
    assert table.appended_since(0) is None


def test_upsert_and_insert_missing_are_idempotent(warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, None, 1), (MON, "a", 2)), tags={"kept": 1})
    for _ in range(2):
        upsert(table, rows((TUE, None, 3)), ["key"])
        insert_missing(table, rows((WED, "a", 4), (WED, "b", 5)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (MON, "a", 2),
        (TUE, None, 3),
        (WED, "b", 5),
    ]
    assert table.tags == {"kept": 1}


def test_compaction_rewrites_only_fragmented_partitions(warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1), (TUE, "b", 2)), "day", tags={"kept": 1})
    table.append(rows((TUE, "c", 3)))
    original_rows = collect_sorted_rows(table.read())
    monday_files = table.read([str(MON)]).inputFiles()
    assert table.compact() == [str(TUE)]
    assert table.compact() == []
    assert (collect_sorted_rows(table.read()), table.tags) == (
        original_rows,
        {"kept": 1},
    )
    assert table.read([str(MON)]).inputFiles() == monday_files
    assert len(table.read([str(TUE)]).inputFiles()) == 1


def test_added_columns_are_null_in_existing_rows(warehouse, rows):
    table = warehouse.table("t")
    table.overwrite(rows((MON, "a", 1)))
    table.add_columns({"value": "int", "note": "string"})
    table.append(rows((TUE, "b", 2)).withColumn("note", F.lit("new")))
    assert collect_sorted_rows(table.read()) == [
        (MON, "a", 1, None),
        (TUE, "b", 2, "new"),
    ]
    assert collect_sorted_rows(table.appended_since(0)) == [(TUE, "b", 2, "new")]


def test_catalog_tracks_latest_version_until_table_is_dropped(
    spark, tmp_path, schema, rows
):
    table = Warehouse(spark, str(tmp_path / "it's a lake"), schema).table("t")
    qualified_name = f"{schema}.t"
    table.overwrite(spark.range(2))
    table.append(spark.range(1))
    assert collect_sorted_rows(spark.table(qualified_name)) == [(0,), (0,), (1,)]
    table.overwrite(rows((MON, "a", 1), (TUE, "b", 2)), "day")
    table.replace_days([str(MON)], rows((MON, "c", 3)))
    assert collect_sorted_rows(spark.table(qualified_name)) == [
        (MON, "c", 3),
        (TUE, "b", 2),
    ]
    monday_df = spark.table(qualified_name).filter(F.col("day") == MON)
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(monday_df)

    table.drop()
    table.drop()
    assert not spark.catalog.tableExists(qualified_name)
    with pytest.raises(MissingTableError):
        table.read()
    assert table.history().count() == 5


def test_warehouse_can_be_reopened_by_schema_name(spark, schema):
    Warehouse(spark, schema=schema).table("t").overwrite(spark.range(2))
    assert (
        Warehouse(spark, schema=f"spark_catalog.{schema}").table("t").read().count()
        == 2
    )


def test_glob_characters_in_path_are_treated_as_literals(spark, tmp_path, rows):
    table = Warehouse(spark, str(tmp_path / "lake [1] {a}")).table("t")
    table.overwrite(rows((MON, "a", 1)), "day")
    assert collect_sorted_rows(table.read()) == [(MON, "a", 1)]
    assert table.history().count() == 1


def test_invalid_identifiers_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="plain"):
        Warehouse(spark, schema="x; DROP SCHEMA y")
    with pytest.raises(ValueError, match="plain"):
        warehouse.table("../elsewhere")


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "première"


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_clear_scratch_preserves_other_job_directories(spark):
    scratch_dir = Path(new_scratch_path(spark, "x"))
    other_job_dir = Path(
        spark.conf.get("spark.checkpoint.dir"), "paystrata-of-another-job"
    )
    for directory in (scratch_dir, other_job_dir):
        directory.mkdir(parents=True)
    clear_scratch(spark)
    assert (scratch_dir.exists(), other_job_dir.exists()) == (False, True)
