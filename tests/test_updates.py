"""Tests for warehouse state persisted across runs: policy, status changes and retracted files."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paystrata.operators.rules import REASON_COLUMN, Rule
from paystrata.plans import gold, managed, silver
from paystrata.plans.bronze import load_new_files
from paystrata.plans.drills import run_with_injected_failure
from paystrata.plans.medallion import build_layers, update_layers
from paystrata.plans.policy import (
    DEFAULT_POLICY,
    FieldRule,
    PolicyError,
    build_custom_policy,
    get_stored_policy,
)
from paystrata.plans.repairs import replay_quarantine
from paystrata.plans.retraction import RETRACTED_ROWS, retract_files
from paystrata.plans.statuses import apply_notices
from paystrata.plans.tables import BRONZE, KPI_MART, LAYERS, QUARANTINE, SILVER
from paystrata.sources.warehouse import Warehouse
from tests.builders import (
    HEADER,
    at,
    make_bronze_df,
    delivery,
    write_landing_files,
    status_change,
    make_status_changes_df,
    record,
)
from tests.compare import collect_sorted_rows

NOW = at("2025-06-01")
CUSTOM_POLICY = build_custom_policy(
    [
        Rule("dq_small", "amount_usd < 20"),
        FieldRule("No. 1", "country", "one_of", allowed=["US"]),
    ],
    {"JPY": Decimal("0.006700")},
)


def read_table_rows(warehouse, table_name, *columns):
    return collect_sorted_rows(
        warehouse.table(table_name).read().select(*columns or "*")
    )


def test_updates_repairs_and_rebuilds_use_stored_policy(warehouse, tmp_path):
    initial_lines = [HEADER, record("big", amount="$25"), record("sloppy", amount="$5")]
    build_layers(
        warehouse,
        write_landing_files(tmp_path / "in", {"a.csv": initial_lines}),
        CUSTOM_POLICY,
    )
    assert (
        get_stored_policy(warehouse) == CUSTOM_POLICY
        and build_custom_policy() == DEFAULT_POLICY
    )
    new_lines = [
        HEADER,
        record("yen", amount="500", currency="JPY"),
        record("lower", country="us"),
    ]
    load_new_files(
        warehouse, write_landing_files(tmp_path / "in", {"b.csv": new_lines})
    )
    for refresh_silver in (silver.catch_up_silver, silver.rebuild_silver):
        refresh_silver(warehouse)
        replay_quarantine(warehouse)
        valid_rows = read_table_rows(warehouse, SILVER, "transaction_id", "amount_usd")
        assert valid_rows == [("sloppy", 5), ("yen", Decimal("3.35"))]
        assert read_table_rows(warehouse, QUARANTINE, "transaction_id", REASON_COLUMN)[
            1
        ] == ("lower", "No. 1")


def test_update_rejects_different_policy(spark, warehouse):
    bronze_df = make_bronze_df(spark, delivery("1"))
    silver.build_silver(warehouse, bronze_df, CUSTOM_POLICY)
    for update in (silver.upsert_deliveries, silver.supersede_deliveries):
        with pytest.raises(PolicyError, match="another policy"):
            update(warehouse, bronze_df, DEFAULT_POLICY)
    assert warehouse.table(QUARANTINE).current.version == 0


def test_invalid_policy_is_rejected_before_any_write(spark, warehouse, tmp_path):
    landing = write_landing_files(tmp_path / "in", {"a.csv": [HEADER, record("1")]})
    with pytest.raises(PolicyError, match="above 0"):
        build_custom_policy(usd_rates={"JPY": Decimal(0)})
    for condition in ("no_such_field > 0", F.col("amount") > 0):
        with pytest.raises((AnalysisException, PolicyError)):
            build_layers(
                warehouse, landing, build_custom_policy([Rule("dq_own", condition)])
            )
    assert not any(warehouse.table(name).exists for name in LAYERS)


def test_silver_build_does_not_cache(spark, warehouse, monkeypatch):
    bronze_df = make_bronze_df(
        spark, delivery("1"), delivery("2", amount="0"), delivery(None)
    )
    monkeypatch.setattr(type(bronze_df), "persist", None)
    assert silver.build_silver(warehouse, bronze_df) == silver.CleaningReport(1, 2)


def test_redelivery_and_rebuild_do_not_restore_voided_payment(spark, warehouse):
    original_df = make_bronze_df(spark, delivery("voided"), delivery("kept"))
    corrected_df = make_bronze_df(
        spark, delivery("voided", amount="7", _ingest_timestamp=NOW)
    )
    silver.build_silver(warehouse, original_df)
    apply_notices(
        warehouse,
        make_status_changes_df(
            spark, status_change(1, "voided", "voided", at("2025-04-03"))
        ),
    )
    for write, bronze_df in (
        (silver.upsert_deliveries, original_df),
        (silver.build_silver, original_df),
        (silver.supersede_deliveries, corrected_df),
        (silver.upsert_deliveries, original_df),
    ):
        write(warehouse, bronze_df)
        assert read_table_rows(warehouse, SILVER, "transaction_id") == [("kept",)]
    apply_notices(
        warehouse,
        make_status_changes_df(
            spark, status_change(2, "voided", "failed", at("2025-04-04"))
        ),
    )
    assert read_table_rows(warehouse, SILVER, "amount_usd", "status") == [
        (7, "failed"),
        (10, "completed"),
    ]


def test_early_status_change_is_applied_when_failed_update_is_retried(spark, warehouse):
    silver.create_silver_tables(warehouse)
    early_changes = [
        status_change(1, "a", "failed", NOW),
        status_change(2, "b", "voided", NOW),
    ]
    update_layers(
        warehouse, make_bronze_df(spark), make_status_changes_df(spark, *early_changes)
    )

    def load_payments(target):
        update_layers(
            target,
            make_bronze_df(spark, *map(delivery, "abc")),
            make_status_changes_df(spark),
        )

    run_with_injected_failure(load_payments, warehouse, SILVER)
    load_payments(warehouse)
    statuses = read_table_rows(warehouse, SILVER, "transaction_id", "status")
    assert statuses == [("a", "failed"), ("c", "completed")]
    assert read_table_rows(
        warehouse, KPI_MART, "daily_revenue_usd", "total_transactions"
    ) == [(10, 2)]


@pytest.mark.parametrize("stop_at", [SILVER, BRONZE])
def test_retracting_file_matches_rebuild_without_it(
    spark, warehouse, tmp_path, stop_at
):
    unaffected_record = record("aside", timestamp="2025-03-01 10:00:00")
    retained_lines = [
        HEADER,
        unaffected_record,
        record("soured"),
        record("mended", amount="-1"),
        ",no id",
    ]
    retracted_lines = [
        HEADER,
        record("soured", amount="0"),
        record("mended"),
        record("only"),
        ",no id",
    ]
    for day, files in enumerate(
        ({"a.csv": retained_lines}, {"b.csv": retracted_lines}), start=1
    ):
        load_new_files(
            warehouse,
            write_landing_files(tmp_path / "in", files),
            now=at(f"2025-05-0{day}"),
        )
    silver.catch_up_silver(warehouse, now=NOW)
    gold.refresh_marts(warehouse, NOW)
    unaffected_files = warehouse.table(KPI_MART).read(["2025-03-01"]).inputFiles()

    def retract(target):
        retract_files(target, spark.sql("SELECT 'b.csv' AS _source_file"), NOW)
        return [
            target.table(name).current.version for name in (*LAYERS, RETRACTED_ROWS)
        ]

    run_with_injected_failure(retract, warehouse, stop_at)
    assert retract(warehouse) == retract(warehouse)
    assert (
        read_table_rows(warehouse, RETRACTED_ROWS, "_source_file") == [("b.csv",)] * 4
    )
    assert warehouse.table(BRONZE).current.rows_written == 0
    assert (
        warehouse.table(KPI_MART).read(["2025-03-01"]).inputFiles() == unaffected_files
    )

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    load_new_files(
        rebuilt,
        write_landing_files(tmp_path / "sound", {"a.csv": retained_lines}),
        now=at("2025-05-01"),
    )
    silver.catch_up_silver(rebuilt, now=NOW)
    gold.refresh_marts(rebuilt, NOW)
    for name in LAYERS:
        assert read_table_rows(warehouse, name) == read_table_rows(rebuilt, name)


def test_layers_build_as_managed_tables_without_stale_data_files(spark, tmp_path):
    for txn_id, table_format in (("1", "parquet"), ("2", "orc")):
        landing = write_landing_files(
            tmp_path / "in", {f"{txn_id}.csv": [HEADER, record(txn_id), ",no id"]}
        )
        managed.build_managed_layers(spark, landing, "managed_layers", table_format)
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables("managed_layers")
    }
    assert table_types == dict.fromkeys(managed.MANAGED_TABLES, "MANAGED")
    listing = collect_sorted_rows(managed.list_managed_tables(spark, "managed_layers"))
    expected_counts = zip(managed.MANAGED_TABLES, (4, 2, 2, 1, 1))
    assert listing == sorted(
        (name, "orc", row_count, row_count) for name, row_count in expected_counts
    )
