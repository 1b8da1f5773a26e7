"""Tests for writing landing files and ingesting them into bronze. All records are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from paystrata.plans.bronze import (
    LoadReport,
    get_rejected_files,
    load_new_files,
    read_landing,
    reload_bronze,
)
from paystrata.plans.cleaning import flag_rows
from paystrata.plans.drills import run_with_injected_failure
from paystrata.plans.queries import synthetic_lookalike
from paystrata.plans.tables import BRONZE, LANDING_FILES
from paystrata.quality import landing_checks
from paystrata.quality.load_audit import REJECTED_RECORDS, audit_load
from paystrata.schemas import LANDING_LINES, SENDER_FIELDS, SchemaError
from paystrata.sources.archive import restore_files
from paystrata.sources.inputs import read_input
from paystrata.sources.landing import (
    CsvLayout,
    export_batches,
    read_batches,
    read_lines,
)
from paystrata.sources.synthetic import (
    MERCHANTS,
    generate_payments,
    generate_payments_like,
)
from tests.builders import (
    HEADER,
    at,
    make_bronze_df,
    delivery,
    make_df,
    write_landing_files,
    record,
)
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows

LAYOUT_WITH_TERMINAL_ID = CsvLayout(
    (*SENDER_FIELDS, "terminal_id"), required=("transaction_id",)
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area [eu]"


def read_bronze_rows(warehouse, *columns):
    return collect_sorted_rows(
        warehouse.table(BRONZE).read().select("transaction_id", *columns)
    )


def test_exported_text_round_trips_through_batch_reader_and_bronze(
    spark, warehouse, landing
):
    rng = random.Random(1)
    # Deliberately corrupted text, made of the characters that CSV treats specially.
    rows = [
        [
            "".join(rng.choices(' ,"\\\t#é🌿a', k=rng.randrange(5)))
            for _ in SENDER_FIELDS
        ]
        for _ in range(500)
    ]
    rows.append([""] * len(SENDER_FIELDS))
    raw_df = make_df(spark, dict.fromkeys(SENDER_FIELDS, "string"), rows)
    expected = sort_rows(tuple(text or None for text in row) for row in rows)

    batches = export_batches(raw_df, str(landing))
    assert (
        collect_sorted_rows(read_batches(spark, str(landing), batches).drop("batch"))
        == expected
    )
    reload_bronze(warehouse, str(landing))
    assert read_bronze_rows(warehouse, *SENDER_FIELDS[1:]) == expected


def test_export_overwrites_only_batches_present_in_input(spark, landing):
    initial_df = make_bronze_df(
        spark, delivery("old"), delivery("other", timestamp="soon")
    )
    batches = export_batches(initial_df, str(landing))
    assert batches == ["batch_2025-04-01", "batch_undated"]
    assert (
        export_batches(make_bronze_df(spark, delivery("new")), str(landing))
        == batches[:1]
    )
    records_df = read_batches(spark, str(landing), batches).select(
        "batch", "transaction_id"
    )
    assert collect_sorted_rows(records_df) == [
        ("batch_2025-04-01", "new"),
        ("batch_undated", "other"),
    ]


def test_restore_preserves_line_order_across_chunks(spark, landing):
    lines = [
        ("a/b c.csv", line_no, f"line {line_no}", at("2025-05-01"))
        for line_no in range(-3, 50)
    ]
    restore_files(
        make_df(spark, LANDING_LINES, reversed(lines)), str(landing), piece_lines=4
    )
    assert (landing / "a/b c.csv").read_text().splitlines() == [
        line[2] for line in lines
    ]


def test_restore_rejects_path_traversal(spark, landing):
    lines_df = make_df(
        spark, LANDING_LINES, [("../escaped.csv", 1, "x", at("2025-05-01"))]
    )
    with pytest.raises(PythonException, match="not a plain path"):
        restore_files(lines_df, str(landing))
    assert not Path(landing.parent, "escaped.csv").exists()


def test_load_maps_columns_by_file_header_and_reports_rejected_files(
    warehouse, landing
):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    files = {
        "b1/a.csv": [HEADER, record("1"), "", "  ", "2,u2"],
        "b1/late/b+c.csv": [
            reverse_fields(HEADER),
            reverse_fields(record("3", amount=" 7")) + ",surplus",
        ],
        "b1/no_header.csv": [record("4"), record("5")],
        "b1/_partial/d.csv": [HEADER, record("6")],
    }
    report = reload_bronze(
        warehouse, write_landing_files(landing, files), now=at("2025-05-01")
    )
    assert report == LoadReport(load_no=1, files_loaded=2, files_set_aside=1, rows=3)
    assert read_bronze_rows(
        warehouse, "amount", "_source_file", F.unix_seconds("_ingest_timestamp")
    ) == [
        ("1", "10.00", "b1/a.csv", at("2025-05-01").timestamp()),
        ("2", None, "b1/a.csv", at("2025-05-01").timestamp()),
        ("3", " 7", "b1/late/b+c.csv", at("2025-05-01").timestamp()),
    ]
    assert collect_sorted_rows(get_rejected_files(warehouse).select("file_path")) == [
        ("b1/no_header.csv",)
    ]


def test_load_drops_only_header_when_file_spans_partitions(
    warehouse, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    ids = [f"{number:03d}" for number in range(200)]
    reload_bronze(
        warehouse,
        write_landing_files(landing, {"big.csv": [HEADER, *map(record, ids), HEADER]}),
    )
    assert read_bronze_rows(warehouse) == [
        (txn_id,) for txn_id in (*ids, "transaction_id")
    ]


def test_load_handles_very_wide_record_and_colon_in_file_name(warehouse, landing):
    files = {"08:30.csv": [HEADER, record("1") + "," * 30_000, record("2")]}
    reload_bronze(warehouse, write_landing_files(landing, files))
    assert read_bronze_rows(warehouse, "_source_file") == [
        ("1", "08:30.csv"),
        ("2", "08:30.csv"),
    ]


def test_load_handles_crlf_line_endings(warehouse, landing):
    reload_bronze(
        warehouse,
        write_landing_files(landing, {"a.csv": [f"{HEADER}\r", f"{record('1')}\r"]}),
    )
    assert read_bronze_rows(warehouse, "status") == [("1", "completed")]


@pytest.mark.parametrize("stop_at", [LANDING_FILES, BRONZE])
def test_files_are_loaded_exactly_once_after_failure(warehouse, landing, stop_at):
    path = write_landing_files(landing, {"b1/a.csv": [HEADER, record("1")]})
    load_new_files(warehouse, path)
    write_landing_files(
        landing, {"b1/late [1].csv": [HEADER, record("2")], "b2/bad.csv": ["x", "y"]}
    )
    run_with_injected_failure(
        lambda target: load_new_files(target, path), warehouse, stop_at
    )
    assert read_bronze_rows(warehouse) == [("1",)]
    assert load_new_files(warehouse, path) == LoadReport(2, 1, 1, 1)
    assert load_new_files(warehouse, path) == LoadReport(3, 0, 0, 0)
    assert read_bronze_rows(warehouse, "load_no") == [("1", 1), ("2", 2)]


def test_lines_of_tabs_or_control_characters_are_records(warehouse, landing):
    # Deliberately corrupted lines.
    lines = [HEADER, "\t", " \t ", "\x01", "", "   ", '"a\uffffb",u1']
    reload_bronze(warehouse, write_landing_files(landing, {"a.csv": lines}))
    expected = [("\x01", None), ("\t", None), (" \t ", None), ("a\uffffb", "u1")]
    assert read_bronze_rows(warehouse, "user_id") == expected


def test_incremental_load_handles_special_file_names_and_skips_loaded_files(
    warehouse, landing
):
    load_new_files(
        warehouse, write_landing_files(landing, {"a.csv": [HEADER, record("1")]})
    )
    new_files = {
        "b2/drop[1] 08:30.csv": [HEADER, record("2")],
        "b2/c*.csv": [HEADER, record("3")],
    }
    load_new_files(
        warehouse,
        write_landing_files(
            landing, {**new_files, "a.csv": [HEADER, record("changed")]}
        ),
    )
    assert read_bronze_rows(warehouse, "_source_file", "load_no") == [
        ("1", "a.csv", 1),
        ("2", "b2/drop[1] 08:30.csv", 2),
        ("3", "b2/c*.csv", 2),
    ]


def test_read_landing_maps_columns_without_join_or_shuffle(spark, landing):
    files = {
        "a.csv": [HEADER, record("1")],
        "b.csv": [",".join(SENDER_FIELDS[::-1]), "failed"],
    }
    records_df = read_landing(spark, write_landing_files(landing, files))
    assert collect_sorted_rows(records_df.select("status")) == [
        ("completed",),
        ("failed",),
    ]
    assert "Exchange" not in get_physical_plan(
        records_df
    ) and "Join" not in get_physical_plan(records_df)


def test_landing_checks_match_for_restored_files_and_archived_lines(
    spark, odd_dir, landing, configure
):
    archived_df = read_input(spark, odd_dir, "landing_lines")
    restore_files(archived_df, str(landing))
    configure({"spark.sql.files.maxPartitionBytes": "2500"})
    restored_df = read_lines(spark, str(landing))
    checks = landing_checks
    for check in (
        checks.batch_inventory,
        checks.header_verdicts,
        checks.malformed_records,
    ):
        results = [
            collect_sorted_rows(check(lines_df).drop("last_landed_at"))
            for lines_df in (restored_df, archived_df)
        ]
        assert results[0] == results[1] != []


def test_audit_reconciles_record_counts_for_every_file(warehouse, landing):
    files = {
        "a.csv": [HEADER, record("1"), "", record("2"), "3,short"],
        "b.csv": [HEADER, record("1")],
        "other.csv": ["id", "1"],
        "empty.csv": [],
        "_done": ["ok", "ok"],
    }
    assert collect_sorted_rows(
        audit_load(warehouse, write_landing_files(landing, files))
    ) == [
        ("_done", "ignored", 0, 0, 0, 0, 0, 0),
        ("a.csv", "exact", 3, 1, 3, 1, 1, 1),
        ("b.csv", "exact", 1, 0, 1, 1, 0, 0),
        ("empty.csv", "mismatch", 0, 0, 0, 0, 0, 0),
        ("other.csv", "mismatch", 1, 0, 0, 0, 0, 0),
    ]
    rejected_df = warehouse.table(REJECTED_RECORDS).read()
    assert collect_sorted_rows(rejected_df) == [("a.csv", 5, "3,short", 2, "short")]


def test_incremental_load_recovers_failed_reload_without_duplicates(warehouse, landing):
    path = write_landing_files(landing, {"a.csv": [HEADER, record("1")]})
    reload_bronze(warehouse, path)
    write_landing_files(landing, {"b.csv": [HEADER, record("2")]})
    run_with_injected_failure(
        lambda target: reload_bronze(target, path), warehouse, BRONZE
    )
    load_new_files(warehouse, path)
    assert read_bronze_rows(warehouse) == [("1",), ("2",)]


def test_schema_change_requires_reload_that_replaces_table_atomically(
    warehouse, landing
):
    files = {
        "a.csv": [HEADER, record("1")],
        "b.csv": ["terminal_id,transaction_id", "T9,2"],
    }
    path = write_landing_files(landing, files)
    reload_bronze(warehouse, path)
    with pytest.raises(SchemaError, match="terminal_id"):
        load_new_files(warehouse, path, LAYOUT_WITH_TERMINAL_ID)
    run_with_injected_failure(
        lambda target: reload_bronze(target, path, LAYOUT_WITH_TERMINAL_ID),
        warehouse,
        BRONZE,
    )
    assert "terminal_id" not in warehouse.table(BRONZE).read().columns
    assert read_bronze_rows(warehouse) == [("1",)]
    with pytest.raises(SchemaError, match="reload"):
        load_new_files(warehouse, path)
    reload_bronze(warehouse, path, LAYOUT_WITH_TERMINAL_ID)
    assert read_bronze_rows(warehouse, "terminal_id") == [("1", None), ("2", "T9")]


def test_generated_payments_depend_on_seed_but_not_partitioning(spark, configure):
    baseline_rows = collect_sorted_rows(generate_payments(spark, days=2, per_day=50))
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert (
        collect_sorted_rows(generate_payments(spark, days=2, per_day=50))
        == baseline_rows
    )
    assert not set(
        collect_sorted_rows(generate_payments(spark, days=2, per_day=50, seed=7))
    ) & set(baseline_rows)


def test_generated_payments_match_expected_distributions(spark):
    payments = flag_rows(generate_payments(spark, days=10, per_day=2000)).toPandas()
    assert payments.transaction_id.is_unique
    assert payments.transaction_id.str.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}").all()
    assert payments.txn_date.value_counts().tolist() == [2000] * 10
    assert payments.user_id.nunique() == 500
    assert (payments.merchant_name.map(MERCHANTS) == payments.merchant_category).all()
    assert (payments.status == "completed").mean() == pytest.approx(0.9, abs=0.01)
    assert (payments.currency == "USD").mean() == pytest.approx(4 / 7, abs=0.015)
    assert payments.amount.astype(float).median() == pytest.approx(33, abs=1.5)
    assert payments._dq_passed.mean() == pytest.approx(0.985, abs=0.003)


def test_synthetic_payments_match_silver_volumes_without_reusing_ids(spark, data_dir):
    silver_df = read_input(spark, data_dir, "silver_txns")
    synthetic_df = synthetic_lookalike(spark, data_dir).withColumn(
        "txn_date", F.to_date("timestamp")
    )
    group_columns = ("merchant_name", "merchant_category", "txn_date")
    assert collect_sorted_rows(
        synthetic_df.select(*group_columns)
    ) == collect_sorted_rows(silver_df.select(*group_columns))
    assert synthetic_df.select("transaction_id").distinct().count() == silver_df.count()
    for id_column in ("transaction_id", "user_id"):
        assert synthetic_df.join(silver_df, id_column).isEmpty()


def test_synthetic_payments_are_independent_of_chunk_size(spark, odd_dir):
    silver_df = read_input(spark, odd_dir, "silver_txns")
    assert collect_sorted_rows(
        generate_payments_like(silver_df, lot_size=2)
    ) == collect_sorted_rows(generate_payments_like(silver_df))
