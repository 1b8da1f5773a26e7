"""Tests for reports with no SQL equivalent, using brute-force references or error bounds."""

import math
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from paystrata.analytics import queries, reach
from paystrata.analytics.amounts import compute_trimmed_ceilings
from tests.brute_force import components, is_within_one_edit
from tests.builders import payment, make_silver_df
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows


def test_name_clusters_match_all_pairs_comparison(spark, data_dir):
    counts_sql = """SELECT merchant_name, count(*) FROM silver_txns
        WHERE merchant_name NOT NULL GROUP BY 1"""
    payment_counts = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    normalized = {
        name: re.sub(r" #[0-9]+\Z", "", name.lower()) for name in payment_counts
    }
    pairs = combinations_with_replacement(set(normalized.values()), 2)
    component_by_name = components(pair for pair in pairs if is_within_one_edit(*pair))
    clusters = defaultdict(list)
    for name in sorted(payment_counts, key=lambda name: (-payment_counts[name], name)):
        clusters[component_by_name[normalized[name]]].append(name)
    expected = [
        (name, names[0], len(names), sum(map(payment_counts.get, names)))
        for names in clusters.values()
        for name in names
    ]
    assert_same_rows(
        collect_sorted_rows(queries.merchant_name_clusters(spark, data_dir)), expected
    )


def test_ceilings_match_reference_sigma_clipping(spark, data_dir):
    expected = []
    log_amounts_sql = (
        "SELECT merchant_category, list(ln(amount_usd)) FROM silver_txns GROUP BY 1"
    )
    for category, log_amounts in (
        connect_duckdb(data_dir).sql(log_amounts_sql).fetchall()
    ):
        retained, iterations = log_amounts, 0
        while True:
            mean, threshold = statistics.mean(retained), 3 * statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        num_removed = len(log_amounts) - len(retained)
        expected.append(
            (
                category,
                iterations,
                len(retained),
                num_removed,
                math.exp(mean + threshold),
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.category_amount_ceilings(spark, data_dir)), expected
    )


def test_retains_amount_at_exactly_three_standard_deviations(spark):
    # With n equal values, a single outlier lies sqrt(n) standard deviations from the mean.
    amounts = {"on the limit": [7] * 9 + [300], "beyond": [7] * 10 + [300]}
    rows = [
        payment("p", usd, merchant_category=name)
        for name in amounts
        for usd in amounts[name]
    ]
    actual_df = compute_trimmed_ceilings(make_silver_df(spark, *rows)).drop(
        "ceiling_usd"
    )
    assert collect_sorted_rows(actual_df) == [
        ("beyond", 1, 10, 1),
        ("on the limit", 0, 10, 0),
    ]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sorted_amounts = connect_duckdb(data_dir).sql(
        """SELECT merchant_category, date_trunc('month', txn_date)::DATE,
            list(amount_usd::DOUBLE ORDER BY amount_usd) FROM silver_txns GROUP BY 1, 2"""
    )
    groups = {
        (category, month): amounts
        for category, month, amounts in sorted_amounts.fetchall()
    }
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(a) for key, a in groups.items()
    }
    for category, month, size, *estimates in actual:
        amounts, tolerance = groups[category, month], 0.002 * size + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(abs(rank - quantile * size) <= tolerance for rank in ranks)


def test_approx_unique_users_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""SELECT {reach.GRAINS}[grouping(merchant_name, month) + 1], merchant_name, month,
            count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month FROM silver_txns)
        GROUP BY CUBE (merchant_name, month) HAVING count(*) > 0"""
    )
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    actual = collect_sorted_rows(queries.approx_unique_users_rollup(spark, data_dir))
    assert {row[:4]: row[4] for row in actual} == expected


def test_user_sketches_have_bounded_size_and_count_returning_users_once(spark):
    silver_df = spark.range(600_000).selectExpr(
        "'shop' AS merchant_name",
        "date_add('2025-01-30', int(id div 200000)) AS txn_date",
        "string(id % 200000) AS user_id",
    )
    sketches_df = reach.build_user_sketches(silver_df)
    register_bytes, header_bytes = 2**14, 40
    assert (
        sketches_df.agg(F.max(F.length("users"))).first()[0]
        == register_bytes + header_bytes
    )
    for row in reach.estimate_users_by_grain(sketches_df).collect():
        assert row.approx_users == pytest.approx(200_000, rel=0.03)
