"""Test data quality checks with non-deterministic or approximate results, or with side effects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paystrata.operators.rules import PASSED_COLUMN, Rule, apply_rules
from paystrata.plans import gold
from paystrata.plans.cleaning import conform, flag_rows
from paystrata.plans.policy import PAYMENT_RULES
from paystrata.quality import gate, queries
from paystrata.quality.causes import failure_hotspots
from paystrata.quality.landing_checks import malformed_records
from paystrata.quality.profile import PREVIEW_COLUMNS, frequent_values
from paystrata.quality.reconciliation import reconcile_marts
from paystrata.quality.registry import evaluate_registry_rules
from paystrata.quality.sampling import stratified_sample
from paystrata.quality.sql import REGISTRY_OUTCOMES
from paystrata.quality.suggestions import suggest_rules
from paystrata.quality.volumes import load_volumes
from paystrata.schemas import LANDING_LINES
from paystrata.sources.inputs import read_input
from tests.builders import (
    HEADER,
    at,
    make_bronze_df,
    delivery,
    make_df,
    payment,
    record,
    make_silver_df,
)
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows


def test_preview_returns_subset_of_bronze_rows(spark, data_dir):
    bronze_rows = collect_sorted_rows(
        read_input(spark, data_dir, "bronze_txns").select(*PREVIEW_COLUMNS)
    )
    preview_rows = collect_sorted_rows(queries.bronze_preview(spark, data_dir))
    assert len(preview_rows) == min(5, len(bronze_rows))
    assert Counter(preview_rows) <= Counter(bronze_rows)


def test_unclosed_quote_is_malformed_regardless_of_delimiter_count(spark):
    unclosed_record = record("1", merchant_name='"Corner Shop')
    lines = [HEADER, unclosed_record, record("2", merchant_name='"Shop, Ltd"')]
    rows = [
        ("a.csv", line_no, line, at("2025-05-01"))
        for line_no, line in enumerate(lines, start=5)
    ]
    malformed_df = malformed_records(make_df(spark, LANDING_LINES, rows))
    assert collect_sorted_rows(malformed_df) == [
        ("a.csv", 6, unclosed_record, None, "unclosed")
    ]


def test_frequent_keys_match_exact_counts_above_threshold(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""SELECT name, value, count(*)
        FROM (UNPIVOT bronze_txns ON transaction_id, user_id, merchant_name) GROUP BY 1, 2
        HAVING count(*) > greatest(1, 0.0004 * (SELECT count(*) FROM bronze_txns))""")
    assert collect_sorted_rows(queries.approx_frequent_keys(spark, data_dir)) == sorted(
        exact_counts.fetchall()
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'warm'
        WHEN id % 7 > 0 THEN string(id) END"""
    df = spark.range(0, 90_000, 1, 5).selectExpr(
        f"{key_expr} AS key", "string(NULL) AS blank"
    )
    counts = {
        value: count
        for _, value, count in collect_sorted_rows(
            frequent_values(df, ["key", "blank"], 0.01)
        )
    }
    assert counts.keys() == {"hot", "warm"}
    assert 30_000 <= counts["hot"] < 30_450
    assert 1_000 <= counts["warm"] < 1_450


def test_quality_gate_holds_or_releases_whole_files(spark, warehouse):
    amounts_by_file = {"on_the_limit.csv": "1111x", "below.csv": "111x"}
    rows = [
        delivery("1", amount=amount, _source_file=name)
        for name in amounts_by_file
        for amount in amounts_by_file[name]
    ]
    gate.apply_file_quality_gate(warehouse, make_bronze_df(spark, *rows))
    for table, expected in ((gate.RELEASED_ROWS, rows[:5]), (gate.HELD_ROWS, rows[5:])):
        assert collect_sorted_rows(
            warehouse.table(table).read()
        ) == collect_sorted_rows(make_bronze_df(spark, *expected))


def test_load_volume_baseline_uses_same_time_slot_on_previous_days(spark):
    load_sizes = [4, 1, 4, 1, 0, 2, 1, 3]
    rows = [
        delivery("1", _ingest_timestamp=at("2025-04-01", 12 * 3600 * load_index))
        for load_index, size in enumerate(load_sizes)
        for _ in range(size)
    ]
    volumes = collect_sorted_rows(
        load_volumes(make_bronze_df(spark, *rows), loads_per_day=2)
    )
    assert [row[1] for row in volumes] == load_sizes
    assert [row[-1] for row in volumes[:4]] == ["no_baseline"] * 2 + ["usual"] * 2
    assert [row[-1] for row in volumes[4:]] == ["missing", "usual", "low", "high"]


def test_load_volumes_exclude_outage_from_baseline_and_flag_stopped_feed(spark):
    rows = [
        delivery("1", _ingest_timestamp=at(f"2025-04-0{day}")) for day in "1278" * 3
    ]
    volumes_df = load_volumes(
        make_bronze_df(spark, *rows), loads_per_day=1, until=F.lit(at("2025-04-09"))
    )
    assert [row[-2:] for row in collect_sorted_rows(volumes_df)] == [
        (None, "no_baseline"),
        (3, "usual"),
        *[(3, "missing")] * 4,
        *[(3, "usual")] * 2,
        (3, "missing"),
    ]


def test_failure_hotspots_detect_concentrated_failures_and_ignore_noise(spark):
    background_rows = [
        delivery(
            "1", merchant_name=f"m{i % 41}", status="?" if i % 20 == 0 else "failed"
        )
        for i in range(1000)
    ]
    hotspot_rows = [
        delivery("1", merchant_name=f"m{i}", country=None, amount="4,5")
        for i in range(9)
    ]
    flagged_df = flag_rows(make_bronze_df(spark, *background_rows, *hotspot_rows))
    hotspots = collect_sorted_rows(failure_hotspots(flagged_df, PAYMENT_RULES))
    assert [row[:5] for row in hotspots] == [
        ("dq_valid_amount", "country", None, 9, 9),
        ("dq_valid_amount_ceiling", "country", None, 9, 9),
    ]


def test_registry_rules_match_sql_when_batched_across_scans(spark, odd_dir):
    bronze_df, registry_df = (
        read_input(spark, odd_dir, name) for name in ("bronze_txns", "dq_rules")
    )
    assert_matches_sql(
        evaluate_registry_rules(bronze_df, registry_df, rules_per_scan=4),
        REGISTRY_OUTCOMES,
        odd_dir,
    )


def test_reconciliation_flags_stale_and_missing_days(spark):
    fields_by_day = {day: {"txn_timestamp": at(f"2025-03-0{day}")} for day in "123"}
    published_df = make_silver_df(
        spark, payment("1", **fields_by_day["1"]), payment("2", **fields_by_day["2"])
    )
    late_df = make_silver_df(
        spark, payment("4", **fields_by_day["2"]), payment("3", **fields_by_day["3"])
    )
    silver_df = published_df.union(late_df)
    result_df = reconcile_marts(
        silver_df, gold.merchant_daily(published_df), gold.daily_kpis(silver_df)
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [True, False, False]


def test_audit_sample_covers_every_stratum_without_bias(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register("drawn", queries.audit_sample(spark, data_dir).toArrow())
    strata = connection.sql(
        """SELECT count(*), count(weight), sum(weight), min(stratum_rows),
            sum(if(weight > 0, by_time - 0.5, 0)), sum(if(weight > 0, by_amount - 0.5, 0))
        FROM (
            SELECT *, count(*) OVER stratum AS size,
                (row_number() OVER (stratum ORDER BY txn_timestamp, transaction_id) - 0.5) / size
                    AS by_time,
                (row_number() OVER (stratum ORDER BY amount_usd, transaction_id) - 0.5) / size
                    AS by_amount
            FROM silver_txns WINDOW stratum AS (PARTITION BY merchant_category, status)) s
        LEFT JOIN drawn USING (transaction_id) GROUP BY s.merchant_category, s.status"""
    ).fetchall()
    for size, sample_size, total_weight, stratum_rows, *_ in strata:
        assert (sample_size, total_weight, stratum_rows) == (
            min(size, 25),
            pytest.approx(size),
            size,
        )
    bias_tolerance = 1.5 * sum(row[1] for row in strata) ** 0.5
    assert abs(sum(row[4] for row in strata)) <= bias_tolerance
    assert abs(sum(row[5] for row in strata)) <= bias_tolerance


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 0) AS stratum")
    sample = collect_sorted_rows(stratified_sample(df, ["stratum"], "id", 5))
    assert (
        collect_sorted_rows(
            stratified_sample(df.orderBy(F.desc("id")), ["stratum"], "id", 5)
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, ["stratum"], "id", 5, seed=1))
        != sample
    )


def test_suggested_rules_detect_injected_errors(spark):
    merchant_categories = {"Inn": "o'lodging", "Cabs": "rides", "Deli": "dining"}
    history_rows = [
        payment(
            f"{name}{i:03d}",
            5 + i,
            merchant_name=name,
            merchant_category=category,
            country=None,
        )
        for name, category in merchant_categories.items()
        for i in range(40)
    ]
    inn_fields = {
        "merchant_name": "Inn",
        "merchant_category": merchant_categories["Inn"],
    }
    incoming_rows = [
        payment("Inn900", **inn_fields),
        payment("Inn901", 4000, **inn_fields),
        payment("Inn902", user_id=None, currency="JPY", **inn_fields),
        payment("much too long", merchant_name="Inn", merchant_category="rides"),
    ]
    suggestions = suggest_rules(
        make_silver_df(spark, *history_rows), make_silver_df(spark, *incoming_rows)
    ).collect()
    assert all(
        rule.history_failed_pct == 0 and rule.field_name != "country"
        for rule in suggestions
    )
    violations = {
        (rule.kind, rule.field_name): rule.failed_rows
        for rule in suggestions
        if rule.failed_rows
    }
    assert violations == {
        ("range", "amount"): 1,
        ("range", "amount_usd"): 1,
        ("not_null", "user_id"): 1,
        ("one_of", "currency"): 1,
        ("length", "transaction_id"): 1,
        ("depends_on", "merchant_category"): 1,
        ("depends_on", "merchant_name"): 1,
    }


def test_suggested_rules_are_robust_to_rare_values(spark):
    def make_payment(index, category):
        return payment(
            str(index), merchant_name=f"m{index % 9}", merchant_category=category
        )

    clean_rows = [make_payment(i, f"c{i % 3}") for i in range(3000)]
    history_df = make_silver_df(
        spark, *clean_rows, *(make_payment(i, f"typo{i}") for i in range(60))
    )
    suggestions = (
        suggest_rules(history_df, history_df)
        .filter("field_name = 'merchant_category'")
        .collect()
    )
    assert {rule.condition for rule in suggestions} == {
        "merchant_category IS NOT NULL",
        "merchant_category IS NULL OR merchant_category IN ('c0', 'c1', 'c2')",
        "merchant_category is the usual one for its merchant_name",
    }


def test_suggested_conditions_can_be_applied_as_rules(spark, data_dir):
    suggestions = (
        queries.dq_rule_suggestions(spark, data_dir)
        .filter("kind <> 'depends_on'")
        .collect()
    )
    rules = [
        Rule(f"{rule.kind}_{rule.field_name}", rule.condition) for rule in suggestions
    ]
    flagged_df = apply_rules(conform(read_input(spark, data_dir, "bronze_txns")), rules)
    failure_counts_df = flagged_df.agg(
        F.count(PASSED_COLUMN), *(F.count_if(~F.col(rule.name)) for rule in rules)
    )
    assert list(failure_counts_df.first()[1:]) == [
        rule.failed_rows for rule in suggestions
    ]
