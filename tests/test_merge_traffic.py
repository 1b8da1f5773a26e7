"""Tests that merges minimize shuffling and produce the same tables with or without broadcasts."""

import pytest
from pyspark.sql import functions as F

from paystrata.operators import joins, sieve
from paystrata.operators.merge import repartition_by_day, replace_rows
from paystrata.plans import silver
from paystrata.plans.statuses import apply_notices
from paystrata.plans.tables import SILVER
from tests.builders import (
    at,
    make_bronze_df,
    delivery,
    status_change,
    make_status_changes_df,
)
from tests.compare import collect_sorted_rows


def get_total_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse):
    df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS key", "DATE '2025-01-01' AS day"
    )
    table = warehouse.table("t")
    updates_df = df.filter("key = md5('7')")
    bytes_before_write = get_total_shuffle_write_bytes(spark)
    table.overwrite(df, "day")
    bytes_after_write = get_total_shuffle_write_bytes(spark)
    assert replace_rows(table, updates_df, updates_df).table_rows == 50_000
    assert (
        get_total_shuffle_write_bytes(spark) - bytes_after_write
        < (bytes_after_write - bytes_before_write) / 20
    )


def test_repartition_by_day_compacts_only_sparse_days(spark):
    day_expr = (
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 'thin' ELSE 'full' END AS day"
    )
    repartitioned_df = repartition_by_day(
        spark.range(0, 20_000, 1, 4).selectExpr(day_expr), "day"
    )
    counts_df = (
        repartitioned_df.withColumn("task", F.spark_partition_id())
        .groupBy("day", "task")
        .count()
    )
    assert sorted(row[-1] for row in collect_sorted_rows(counts_df)) == [
        200,
        200,
        4900,
        4900,
        4900,
        4900,
    ]


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_joins_are_exact_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    large_df = spark.range(3000).selectExpr("nullif(id % 2000, 5) AS key", "id")
    small_df = spark.range(300).selectExpr("int(nullif(id % 200, 9) * 17) AS key")
    for left_df, right_df, how in (
        (large_df, small_df, "inner"),
        (small_df, large_df, "semi"),
    ):
        result_df = sieve.bloom_filter_join(left_df, right_df, "key", how)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            left_df.join(right_df, "key", how)
        )
    expected_df = joins.null_safe_join(large_df, small_df, ["key"], "left_anti")
    assert collect_sorted_rows(
        sieve.null_safe_anti_join(large_df, small_df, size=1)
    ) == collect_sorted_rows(expected_df)


def test_duplicate_candidates_have_few_false_positives(spark):
    df = spark.range(10_100).selectExpr("string(nullif(id % 10000, 0)) AS key")
    candidates_df, unique_df = sieve.split_duplicate_candidates(df, "key")
    assert 200 <= candidates_df.count() < 500
    assert unique_df.distinct().count() == 10_100 - candidates_df.count()


def test_updates_too_large_to_broadcast_preserve_merge_semantics(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    update_time = at("2025-06-01")
    silver.build_silver(warehouse, make_bronze_df(spark, *map(delivery, "abc")))
    changes = [
        status_change(1, "a", "voided", update_time),
        status_change(2, "d", "failed", update_time),
    ]
    apply_notices(warehouse, make_status_changes_df(spark, *changes))
    newer_rows = [
        delivery(txn_id, amount="7", _ingest_timestamp=update_time) for txn_id in "abdd"
    ]
    silver.upsert_deliveries(
        warehouse, make_bronze_df(spark, *newer_rows, delivery("c", amount="1"))
    )
    result_df = (
        warehouse.table(SILVER).read().select("transaction_id", "amount_usd", "status")
    )
    assert collect_sorted_rows(result_df) == [
        ("b", 7, "completed"),
        ("c", 10, "completed"),
        ("d", 7, "failed"),
    ]
