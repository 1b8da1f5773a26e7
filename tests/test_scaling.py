"""Test job scalability by checking physical plans and shuffle skew from hot keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.analytics import activity, cardholders, merchants, sequences
from paystrata.operators.skew import ROWS_PER_PART
from paystrata.plans import gold, reports, statuses
from paystrata.plans.cleaning import flag_payments, flag_rows
from paystrata.quality import audits, landing_checks, profile
from paystrata.quality.sampling import stratified_sample
from paystrata.sources.inputs import read_input
from tests.builders import at, delivery, status_change, payment
from tests.compare import get_physical_plan
from tests.odd_tables import write_tables

# Large enough that the hot key (a third of the rows) exceeds the per-task row target for one key.
NUM_ROWS = 5 * ROWS_PER_PART


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed synthetic tables where every third row shares a user, merchant, ID or file."""

    def make_key(index, cardinality):
        return "hot" if index % 3 == 0 else f"k{index % cardinality}"

    def make_timestamp(index):
        return at("2025-01-01", 97 * index)

    indices = range(NUM_ROWS)
    silver_rows = [
        payment(
            f"k{i}" if i else "hot",
            user_id=make_key(i, 5003),
            merchant_name=make_key(i, 1009),
            txn_timestamp=make_timestamp(i),
            status="completed" if i % 10 else "failed",
        )
        for i in indices
    ]
    tables = {
        "silver_txns": silver_rows,
        "bronze_txns": [
            delivery(make_key(i, NUM_ROWS), amount=str(i)) for i in indices
        ],
        "status_changes": [
            status_change(i, make_key(i, NUM_ROWS), "failed", make_timestamp(i))
            for i in indices
        ],
        "landing_lines": [
            {
                "file_path": f"{make_key(i, 1009)}.csv",
                "line_no": i,
                "line": "x",
                "landed_at": make_timestamp(i),
            }
            for i in indices
        ],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def measure_shuffle_bytes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes in bytes for each shuffle stage."""
    df.collect()
    shuffle_sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_sizes


@pytest.mark.parametrize(
    "job, table",
    [
        (flag_payments, "bronze_txns"),
        (profile.profile_fields, "bronze_txns"),
        (audits.repeated_ids, "bronze_txns"),
        (landing_checks.header_verdicts, "landing_lines"),
        (statuses.winning_notices, "status_changes"),
        (gold.merchant_daily, "silver_txns"),
        (gold.daily_kpis, "silver_txns"),
        (activity.slice_cube, "silver_txns"),
        (cardholders.spend_profiles, "silver_txns"),
        (merchants.monthly_figures, "silver_txns"),
        (merchants.failure_spikes, "silver_txns"),
        (sequences.repeated_charges, "silver_txns"),
        (sequences.retries, "silver_txns"),
        (sequences.bursts, "silver_txns"),
    ],
)
def test_hot_key_does_not_skew_shuffle_partitions(spark, hot_dir, job, table):
    shuffle_sizes = measure_shuffle_bytes(job(read_input(spark, hot_dir, table)))
    assert max(map(max, shuffle_sizes)) < max(map(sum, shuffle_sizes)) / 4


def test_naive_window_shuffles_hot_key_to_one_partition(spark, hot_dir):
    silver_df = read_input(spark, hot_dir, "silver_txns")
    lag_expr = F.expr(
        "lag(transaction_id) OVER (PARTITION BY user_id ORDER BY txn_timestamp)"
    )
    [partition_sizes] = measure_shuffle_bytes(silver_df.select(lag_expr))
    assert max(partition_sizes) > sum(partition_sizes) / 4


def test_row_validation_uses_single_scan_without_shuffles_or_python_udfs(
    spark, hot_dir
):
    plan = get_physical_plan(flag_rows(read_input(spark, hot_dir, "bronze_txns")))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_deduplication_uses_single_scan(spark, hot_dir):
    plan = get_physical_plan(flag_payments(read_input(spark, hot_dir, "bronze_txns")))
    assert plan.count("ReadSchema") == 1


def test_mart_scans_prune_unused_columns(spark, hot_dir):
    silver_df = read_input(spark, hot_dir, "silver_txns")

    def get_scanned_columns(build_mart):
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>", get_physical_plan(build_mart(silver_df))
        )
        return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]

    common_columns = {"user_id", "is_online", "status", "txn_date", "amount_usd"}
    assert get_scanned_columns(gold.merchant_daily) == [
        common_columns | {"merchant_name", "merchant_category"}
    ]
    assert get_scanned_columns(gold.daily_kpis) == [
        common_columns,
        {"merchant_category", "txn_date", "amount_usd"},
    ]


def test_filters_are_pushed_down_to_scan(spark, hot_dir):
    plan = get_physical_plan(
        sequences.repeated_charges(read_input(spark, hot_dir, "silver_txns"))
    )
    assert re.search(r"PushedFilters: .*EqualTo\(status,completed\)", plan)


def test_top_k_selection_avoids_full_sort(spark, hot_dir):
    silver_df = read_input(spark, hot_dir, "silver_txns")
    top_merchants_df = reports.top_merchants_by_spend(
        gold.merchant_daily(silver_df), 10
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_merchants_df)
    sample_df = stratified_sample(silver_df, ["status"], "transaction_id", 5)
    assert re.search(r"row_number\(\), 5, Partial", get_physical_plan(sample_df))
