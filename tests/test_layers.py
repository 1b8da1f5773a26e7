"""Tests for silver and gold builds, incremental updates and failure recovery."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystrata.operators.rules import REASON_COLUMN, Rule
from paystrata.plans import gold, reports
from paystrata.plans.bronze import load_new_files, reload_bronze
from paystrata.plans.cleaning import conform, flag_payments, flag_rows
from paystrata.plans.drills import run_with_injected_failure
from paystrata.plans.medallion import build_layers, list_layer_tables, run_medallion
from paystrata.plans.policy import PAYMENT_RULES, RAW_COLUMN, DEFAULT_POLICY
from paystrata.plans.repairs import replay_quarantine
from paystrata.plans.silver import (
    CleaningReport,
    build_silver,
    catch_up_silver,
    split_payments,
    upsert_deliveries,
    write_silver,
)
from paystrata.plans.statuses import REJECTED_NOTICES, apply_notices
from paystrata.plans.tables import KPI_MART, LAYERS, MERCHANT_MART, QUARANTINE, SILVER
from paystrata.schemas import SchemaError
from paystrata.sources.warehouse import Warehouse
from tests.builders import (
    HEADER,
    at,
    make_bronze_df,
    delivery,
    write_landing_files,
    status_change,
    make_status_changes_df,
    payment,
    record,
    make_silver_df,
)
from tests.compare import collect_sorted_rows
from tests.odd_tables import EDGE_CASE_VALUES

NOW = at("2025-06-01")
FILES = {
    "b1/a.csv": [
        HEADER,
        record("1"),
        record("2", amount="-1"),
        record("3", status="failed"),
    ]
}


def read_table_rows(warehouse, table_name, *columns):
    return collect_sorted_rows(
        warehouse.table(table_name).read().select(*columns or "*")
    )


def test_amount_limits_are_exclusive_and_applied_in_usd(spark):
    expected = {
        "0 USD": False,
        "0.01 USD": True,
        "49999.99 USD": True,
        "50000 USD": False,
    }
    expected |= {
        "46296.29 EUR": True,
        "46296.30 EUR": False,
        "0.006 CAD": False,
        "9e13 GBP": False,
    }
    rows = [
        delivery(text, amount=text.split()[0], currency=text.split()[1])
        for text in expected
    ]
    flagged_df = flag_rows(make_bronze_df(spark, *rows))
    assert (
        dict(collect_sorted_rows(flagged_df.select("transaction_id", "_dq_passed")))
        == expected
    )


def test_cleaning_is_independent_of_ansi_mode(spark, configure):
    parsed_fields = ("amount", "timestamp")
    rows = [
        delivery("1", **{field: value})
        for field in parsed_fields
        for value in EDGE_CASE_VALUES[field]
    ]
    ansi_rows = collect_sorted_rows(conform(make_bronze_df(spark, *rows)))
    configure({"spark.sql.ansi.enabled": "false"})
    assert collect_sorted_rows(conform(make_bronze_df(spark, *rows))) == ansi_rows


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(
            delivery,
            st.sampled_from([None, "a", "b", "c", "d", "e"]),
            amount=st.sampled_from(["5", "7", "-1", None]),
            status=st.sampled_from(["completed", " FAILED", None]),
            _source_file=st.sampled_from(["a.csv", "b.csv"]),
        ),
        min_size=12,
    )
)
def test_each_payment_is_routed_to_one_table_regardless_of_row_order(spark, rows):
    def route_payments(bronze_rows, num_partitions):
        bronze_df = make_bronze_df(spark, *bronze_rows).repartition(num_partitions)
        return [
            collect_sorted_rows(df)
            for df in split_payments(flag_payments(bronze_df), now=NOW)
        ]

    valid_rows, quarantined_rows = route_payments(rows, 1)
    assert route_payments(rows[::-1], 3) == [valid_rows, quarantined_rows]
    input_ids = [row["transaction_id"] for row in rows]
    output_ids = [row[0] for row in valid_rows + quarantined_rows]
    assert output_ids.count(None) == input_ids.count(None)
    assert sorted(filter(None, output_ids)) == sorted(set(input_ids) - {None})


def test_rules_and_fx_rates_are_configurable(spark, warehouse):
    rules = (*PAYMENT_RULES[:-1], Rule("dq_small", "amount_usd < 5"))
    policy = replace(DEFAULT_POLICY, rules=rules, usd_rates={"JPY": Decimal("0.0067")})
    bronze_df = make_bronze_df(
        spark, delivery("yen", amount="500", currency="JPY"), delivery("big")
    )
    report = build_silver(warehouse, bronze_df, policy)
    assert (report, report.pass_rate) == (CleaningReport(1, 1), 0.5)
    assert read_table_rows(warehouse, SILVER, "amount_usd") == [(Decimal("3.35"),)]
    assert read_table_rows(
        warehouse, QUARANTINE, REASON_COLUMN, f"{RAW_COLUMN}.amount"
    ) == [("dq_small", "10.00")]


def test_invalid_bronze_schema_is_rejected_before_any_write(spark, warehouse):
    bronze_df = (
        make_bronze_df(spark, delivery("1"))
        .drop("country")
        .withColumn("amount", F.lit(1.5))
    )
    with pytest.raises(SchemaError, match="amount is double.*country is missing"):
        build_silver(warehouse, bronze_df)
    assert not warehouse.table(QUARANTINE).exists


def test_upsert_applies_only_newer_valid_records_and_is_idempotent(spark, warehouse):
    existing_rows = [
        payment(txn_id, 1, _ingest_timestamp=at("2025-04-02")) for txn_id in "abc"
    ]
    write_silver(warehouse, make_silver_df(spark, *existing_rows))
    later_ingest = {"_ingest_timestamp": at("2025-04-03")}
    bronze_df = make_bronze_df(
        spark,
        delivery("a"),
        delivery("b", **later_ingest),
        delivery("c", amount="n/a", **later_ingest),
        delivery("d"),
        *[delivery(None)] * 2,
    )
    rows_before = read_table_rows(warehouse, SILVER)
    run_with_injected_failure(
        lambda target: upsert_deliveries(target, bronze_df), warehouse, SILVER
    )
    assert read_table_rows(warehouse, SILVER) == rows_before

    upsert_deliveries(warehouse, bronze_df)
    assert upsert_deliveries(warehouse, bronze_df).rows_written == 0
    amounts = read_table_rows(warehouse, SILVER, "transaction_id", "amount_usd")
    assert amounts == [("a", 1), ("b", 10), ("c", 1), ("d", 10)]
    assert read_table_rows(warehouse, QUARANTINE, "transaction_id") == [
        ("c",),
        (None,),
        (None,),
    ]


def test_quarantine_replay_moves_repaired_rows_exactly_once_after_failure(
    spark, warehouse
):
    repairable_row = delivery(
        "1", amount="$4,5", currency=" eur", timestamp="2025-04-01T08:30:00Z"
    )
    unrepairable_rows = [delivery("2", amount="-4,5"), delivery(None, amount="$1")]
    build_silver(warehouse, make_bronze_df(spark, repairable_row, *unrepairable_rows))
    run_with_injected_failure(replay_quarantine, warehouse, QUARANTINE)
    replay_quarantine(warehouse)
    result_df = replay_quarantine(warehouse)
    assert collect_sorted_rows(result_df.select("transaction_id", "released")) == [
        ("2", False)
    ]
    assert read_table_rows(warehouse, SILVER, "transaction_id", "amount_usd") == [
        ("1", Decimal("4.86"))
    ]
    assert read_table_rows(warehouse, QUARANTINE, "transaction_id") == [("2",), (None,)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_status_change_batches_are_order_independent(spark, warehouse, order):
    early, late = at("2025-03-04"), at("2025-03-05")
    batches = [
        [
            (1, "a", "voided", early),
            (2, "b", "failed", early),
            (3, "x", "failed", early),
        ],
        [(4, "a", " Pending", late), (5, "b", "voided", late), (6, "c", "?", late)],
    ]
    batches = [[status_change(*fields) for fields in batch] for batch in batches]
    write_silver(warehouse, make_silver_df(spark, *map(payment, "abc")))
    first_batch_df = make_status_changes_df(spark, *batches[order[0]])
    run_with_injected_failure(
        lambda target: apply_notices(target, first_batch_df), warehouse, SILVER
    )
    for batch_index in order:
        apply_notices(
            warehouse, make_status_changes_df(spark, *batches[batch_index] * 2)
        )
    assert read_table_rows(
        warehouse, SILVER, "transaction_id", "status", "change_id", "user_id"
    ) == [
        ("a", "pending", 4, "u1"),
        ("c", "completed", None, "u1"),
    ]
    rejected_rows = read_table_rows(warehouse, REJECTED_NOTICES, "change_id", "problem")
    assert rejected_rows == [(3, "unknown_payment"), (6, "unknown_status")]


def test_top_category_ties_add_rows_only_with_keep_ties(spark):
    tied_rows = [
        payment(str(category), merchant_category=category)
        for category in ("rides", None, "dining")
    ]
    silver_df = make_silver_df(spark, *tied_rows, payment("undated", txn_date=None))
    assert collect_sorted_rows(gold.daily_kpis(silver_df).select("top_category")) == [
        ("dining",)
    ]
    top_categories_df = gold.daily_kpis(silver_df, keep_ties=True).select(
        "top_category"
    )
    assert collect_sorted_rows(top_categories_df) == [("dining",), ("rides",), (None,)]


def test_period_summary_uses_earliest_peak_and_weights_days_equally(spark):
    next_day = {"txn_timestamp": at("2025-03-04")}
    failed = [payment(txn_id, status="failed", **next_day) for txn_id in "cd"]
    kpis_df = gold.daily_kpis(
        make_silver_df(spark, payment("a"), payment("b", **next_day), *failed)
    )
    summary = collect_sorted_rows(reports.period_summary(kpis_df))
    assert summary == [(20, 4, Decimal("33.34"), date(2025, 3, 3), 10)]


def test_refresh_rewrites_only_changed_date_partitions(spark, warehouse):
    existing_rows = [payment("stays"), payment("moves", txn_timestamp=at("2025-03-04"))]
    write_silver(warehouse, make_silver_df(spark, *existing_rows))
    gold.refresh_marts(warehouse, NOW)
    mart = warehouse.table(MERCHANT_MART)
    files_before = mart.read(["2025-03-03"]).inputFiles()

    upsert_deliveries(warehouse, make_bronze_df(spark, delivery("moves")))
    assert gold.refresh_merchant_mart(warehouse, NOW) == ["2025-03-04", "2025-04-01"]
    assert gold.refresh_merchant_mart(warehouse, NOW) == []
    assert mart.read(["2025-03-03"]).inputFiles() == files_before
    gold.refresh_kpi_mart(warehouse, NOW)
    silver_df = warehouse.table(SILVER).read()
    for table_name, build_mart in (
        (MERCHANT_MART, gold.merchant_daily),
        (KPI_MART, gold.daily_kpis),
    ):
        assert read_table_rows(warehouse, table_name) == collect_sorted_rows(
            gold.with_update_time(build_mart(silver_df), NOW)
        )


def test_incremental_silver_update_matches_full_rebuild(spark, warehouse, tmp_path):
    def load_file(file_name, ingest_time, *records):
        load_new_files(
            warehouse,
            write_landing_files(tmp_path / "in", {file_name: [HEADER, *records]}),
            now=at(ingest_time),
        )

    load_file(
        "a.csv",
        "2025-05-02",
        record("sours"),
        record("mends", amount="-1"),
        record("firm"),
        ",u",
    )
    catch_up_silver(warehouse, now=NOW)
    load_file("b.csv", "2025-05-03", record("sours", status="?"), record("mends"), ",u")
    run_with_injected_failure(
        lambda target: catch_up_silver(target, now=NOW), warehouse, SILVER
    )
    load_file("c.csv", "2025-05-01", record("firm", amount="-1"), record("new"))
    catch_up_silver(warehouse, now=NOW)

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_silver(rebuilt_warehouse, warehouse.table("bronze").read(), now=NOW)
    assert read_table_rows(warehouse, SILVER, "transaction_id") == [
        ("firm",),
        ("mends",),
        ("new",),
    ]
    for table_name in (SILVER, QUARANTINE):
        assert read_table_rows(warehouse, table_name) == read_table_rows(
            rebuilt_warehouse, table_name
        )

    reload_bronze(
        warehouse,
        write_landing_files(tmp_path / "other", {"z.csv": [HEADER, record("only")]}),
    )
    catch_up_silver(warehouse)
    assert read_table_rows(warehouse, SILVER, "transaction_id") == [("only",)]


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    """Return a landing path and each table's rows after an uninterrupted run over it."""
    landing_path = write_landing_files(tmp_path_factory.mktemp("landing"), FILES)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    build_layers(warehouse, landing_path, now=NOW)
    return landing_path, [
        read_table_rows(warehouse, table_name) for table_name in LAYERS
    ]


@pytest.mark.parametrize(
    "stop_at, runs", [(SILVER, [1, 2, 2, 2, 2]), (KPI_MART, [1, 1, 1, 1, 2])]
)
def test_restart_runs_only_incomplete_stages(warehouse, undisturbed, stop_at, runs):
    landing_path, expected = undisturbed
    run_with_injected_failure(
        lambda target: build_layers(target, landing_path, now=NOW), warehouse, stop_at
    )
    assert not warehouse.table(stop_at).exists
    build_layers(warehouse, landing_path, now=NOW)
    assert [read_table_rows(warehouse, table_name) for table_name in LAYERS] == expected
    assert dict(
        collect_sorted_rows(list_layer_tables(warehouse).drop("row_count"))
    ) == dict(zip(LAYERS, runs))


def test_updates_after_build_are_incremental_and_not_treated_as_interrupted_build(
    warehouse, tmp_path
):
    landing_path = write_landing_files(tmp_path / "in", FILES)
    build_layers(warehouse, landing_path)
    load_new_files(
        warehouse,
        write_landing_files(tmp_path / "in", {"b2/a.csv": [HEADER, record("4")]}),
    )
    catch_up_silver(warehouse)
    gold.refresh_marts(warehouse)
    rows_merged = warehouse.table(SILVER).current.rows_written

    build_layers(
        warehouse,
        write_landing_files(tmp_path / "in", {"b3/a.csv": [HEADER, record("5")]}),
    )
    assert read_table_rows(warehouse, KPI_MART, "total_transactions") == [(4,)]
    assert rows_merged == 1


def test_rerun_after_completed_run_rebuilds_all_layers(spark, tmp_path):
    landing_path = write_landing_files(tmp_path / "in", FILES)
    warehouse_path = str(tmp_path / "lake")
    run_medallion(spark, landing_path, "rebuilt_twice", warehouse_path)
    write_landing_files(
        tmp_path / "in", {"b2/a.csv": [HEADER, record("2", amount="5")]}
    )
    warehouse = run_medallion(spark, landing_path, "rebuilt_twice")
    assert {row.written_by_run for row in list_layer_tables(warehouse).collect()} == {2}
    kpis_df = spark.sql(
        f"SELECT daily_revenue_usd, total_transactions FROM rebuilt_twice.{KPI_MART}"
    )
    assert collect_sorted_rows(kpis_df) == [(15, 3)]
