"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from paystrata import schemas
from paystrata.analytics import queries as analytics
from paystrata.plans import queries as plans
from paystrata.quality import queries as quality
from paystrata.streaming import queries as streaming
from tests.builders import HEADER, at, delivery, status_change, payment
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import write_tables

MONDAY, FRIDAY, SATURDAY = (date(2025, 3, day) for day in (3, 28, 29))
NOON, FRIDAY_9, SATURDAY_9 = (
    datetime(2025, 3, *day_hour) for day_hour in ((3, 12), (28, 9), (29, 9))
)
FIRST_LOAD = datetime(2025, 4, 2)
SECOND_LOAD = datetime(2025, 4, 2, 6)
LANDED_AT = datetime(2025, 5, 1)


def make_payment(
    name, usd, user_id, merchant_name, category, status, moment, **overrides
):
    party_fields = {
        "user_id": user_id,
        "merchant_name": merchant_name,
        "merchant_category": category,
    }
    return payment(
        name,
        usd,
        status=status,
        txn_timestamp=at(str(moment)),
        **party_fields,
        **overrides,
    )


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns, row)) for row in rows]


FOREIGN_PAYMENT_FIELDS = {
    "currency": "EUR",
    "amount": Decimal("18.5"),
    "is_online": False,
}
FILES = {
    "day1/a.csv": [HEADER, "1", " ", "\t"],
    "day1/late/b.csv": [",".join(sorted(schemas.SENDER_FIELDS))],
    "day1/_done": ["ok", "ok"],
    "loose.csv": [HEADER.replace("amount", "Amount") + ",", "1"],
}
TABLES = {
    "silver_txns": [
        make_payment("a", 10, "u1", "Corner Shop", "groceries", "completed", NOON),
        make_payment(
            "b",
            20,
            "u2",
            "Corner Shop",
            "groceries",
            "completed",
            NOON,
            **FOREIGN_PAYMENT_FIELDS,
        )
        | {"_ingest_timestamp": at("2025-03-05 12:00")},
        make_payment("c", 30, "u1", "Cabs", "rides", "failed", NOON),
        make_payment("d", "5.005", "u3", "Cabs", "rides", "pending", SATURDAY_9),
        make_payment("e", 10, "u3", None, None, "completed", SATURDAY_9)
        | {"_ingest_timestamp": at("2025-03-30 09:00")},
        make_payment("f", 7, "u1", "cabs ", None, "pending", FRIDAY_9),
    ],
    "status_changes": [
        status_change(1, "a", "voided", at("2025-03-04")),
        status_change(2, "c", " Completed", at("2025-03-04")),
        status_change(3, "d", "completed", at("2025-03-30"))
        | {"received_at": at("2025-04-01")},
    ],
    "merchants": rows_to_dicts(
        schemas.MERCHANTS,
        (1, "Corner Shop", "groceries", None),
        (2, "CORNER SHOP", "retail", 3),
        (3, "Cabs", "rides", 4),
        (4, "Holding", None, 99),
    ),
    "bronze_txns": [
        *[delivery("1")] * 2,
        delivery(
            "1",
            amount="-1",
            _source_file="b.csv",
            _ingest_timestamp=at(str(SECOND_LOAD)),
        ),
        delivery("2", merchant_name=" Café"),
        delivery("3", amount=None),
        delivery("4", status=None, user_id=None),
        delivery(None, currency="usd"),
    ],
    "dq_rules": rows_to_dicts(
        schemas.DQ_RULES,
        ("short", "merchant_name", "max_length", 5, None, True),
        ("positive", "amount", "greater_than", -1, None, True),
        ("unclear", "amount", "about", 10, None, True),
        ("off", "amount", "not_null", None, None, False),
    ),
    "landing_lines": [
        {
            "file_path": path,
            "line_no": line_no,
            "line": line,
            "landed_at": at(str(LANDED_AT)),
        }
        for path, lines in FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ],
}
BOTH_AMOUNT_RULES = "dq_valid_amount, dq_valid_amount_ceiling"

EXPECTED_RESULTS = {
    plans.category_daily_rank: [
        (MONDAY, "groceries", 30, 1),
        (MONDAY, "rides", 30, 1),
        (FRIDAY, None, 7, 1),
        (SATURDAY, None, 10, 1),
        (SATURDAY, "rides", 5.005, 2),
    ],
    plans.top_merchants: [
        (1, "Cabs", 35.01, 2),
        (2, "Corner Shop", 30, 2),
        (3, None, 10, 1),
        (4, "cabs ", 7, 1),
    ],
    plans.gold_kpi_restatement: [
        (MONDAY, 3, 2, 30, 50, 20, 33.33, 0),
        (FRIDAY, 1, 1, 0, 0, 0, 0, 0),
        (SATURDAY, 2, 2, 10, 15.01, 5.01, 0, 0),
    ],
    plans.pending_aging: [
        ("Cabs", "1-3", 1, 5.01, SATURDAY_9),
        ("cabs ", "4-7", 1, 7, FRIDAY_9),
    ],
    quality.layer_summary: [(7, 1, 4, 2, 14.3, 20)],
    quality.quarantine_breakdown: [
        ("dq_no_null_txn_id, dq_valid_currency", 1, 1),
        ("dq_no_null_user, dq_valid_status", 1, 2),
        ("dq_valid_amount", 1, 3),
        (BOTH_AMOUNT_RULES, 1, 4),
    ],
    quality.dq_rule_counts: [
        ("dq_valid_amount", 2, 1, 28.57),
        ("dq_valid_amount_ceiling", 1, 0, 14.29),
        ("dq_no_null_txn_id", 1, 0, 14.29),
        ("dq_no_null_user", 1, 0, 14.29),
        ("dq_valid_status", 1, 0, 14.29),
        ("dq_valid_timestamp", 0, 0, 0),
        ("dq_valid_currency", 1, 0, 14.29),
    ],
    quality.dq_registry_rules: [
        ("short", True, 6, 2),
        ("positive", True, 2, 2),
        ("unclear", False, None, None),
    ],
    quality.dq_silent_loss_audit: [
        ("3", "a.csv", "undecided", BOTH_AMOUNT_RULES),
        (None, "a.csv", "null_id", ""),
    ],
    quality.duplicate_id_audit: [("1", 3, 2, 2, FIRST_LOAD, SECOND_LOAD, 2)],
    quality.landing_inventory: [
        ("day1", 2, 1, 2, 1, LANDED_AT),
        (None, 1, 0, 1, 0, LANDED_AT),
    ],
    quality.landing_header_check: [
        ("day1/a.csv", "exact", "", 0),
        ("day1/late/b.csv", "reordered", "", 0),
        ("loose.csv", "mismatch", "amount", 2),
    ],
    analytics.hourly_activity: [
        ("groceries", 1, 12, 2, 30, 0, 100),
        ("rides", 1, 12, 1, 30, 100, 50),
        ("rides", 6, 9, 1, 5.01, 0, 50),
        (None, 5, 9, 1, 7, 0, 50),
        (None, 6, 9, 1, 10, 0, 50),
    ],
    analytics.late_arrival_report: [
        (MONDAY, 3, 1, 20, 3600, 172_800, 172_800),
        (FRIDAY, 1, 0, 0, 3600, 3600, 3600),
        (SATURDAY, 2, 0, 0, 3600, 86_400, 86_400),
    ],
    analytics.currency_exposure: [
        (MONDAY, 10, 18.5, 0, 0, 30, 66.67),
        (FRIDAY, 0, 0, 0, 0, 0, None),
        (SATURDAY, 10, 0, 0, 0, 10, 0),
    ],
    analytics.merchant_category_lookup: [
        *((txn_id, 2, "retail", "differs") for txn_id in "ab"),
        *((txn_id, 3, "rides", "agrees") for txn_id in "cd"),
        ("e", None, None, "unregistered"),
        ("f", 3, "rides", "filled"),
    ],
    analytics.merchant_group_rollup: [(4, 2, 5, 3, 72.01), (None, 0, 1, 1, 10)],
    analytics.user_spend_profile: [
        ("u1", NOON, FRIDAY_9, 3, 2, 3, 10, 100, 33.33, "rides"),
        ("u2", NOON, NOON, 1, 1, 1, 20, 0, 0, "groceries"),
        ("u3", SATURDAY_9, SATURDAY_9, 2, 1, 1, 10, 100, 0, "rides"),
    ],
    analytics.user_spend_concentration: [
        ("u2", 20, 1, 0.5, 4),
        ("u1", 10, 2, 0.75, 7),
        ("u3", 10, 3, 1, 10),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_same_rows(
        collect_sorted_rows(query(spark, worked_dir)), EXPECTED_RESULTS[query]
    )


def test_sql_null_semantics_omit_rows_and_rules_that_evaluate_to_null(
    spark, worked_dir
):
    result_df = plans.silver_quarantine_plain_nulls(spark, worked_dir)
    assert collect_sorted_rows(
        result_df.select("transaction_id", "dq_valid_status", "_quarantine_reason")
    ) == [
        ("1", True, "dq_valid_amount"),
        ("4", None, "dq_no_null_user"),
        (None, True, "dq_no_null_txn_id, dq_valid_currency"),
    ]


def test_bronze_profile_counts_nulls_padding_and_format_matches(spark, worked_dir):
    profile = {
        column: stats
        for column, *stats in collect_sorted_rows(
            quality.bronze_profile(spark, worked_dir)
        )
    }
    assert profile["amount"] == [7, 1, 0, 2, 5, 6]
    assert profile["merchant_name"] == [7, 0, 1, 2, 11, None]
    assert profile["transaction_id"] == [7, 1, 0, 4, 1, 0]


def test_drift_compares_smoothed_distributions(spark, worked_dir):
    result_df = quality.delivery_drift(spark, worked_dir).filter("feature = 'status'")
    # Smoothed proportions: 7/9, 1/9 and 1/9 for the day; 7/15, 5/15 and 3/15 for the silver baseline.
    expected_psi = pytest.approx(0.15892 + 0.24414 + 0.05225, abs=1e-4)
    assert collect_sorted_rows(result_df) == [
        (FIRST_LOAD.date(), "status", 3, expected_psi, True)
    ]


def test_dq_monitor_starts_new_window_at_six_hour_boundary(spark, worked_dir):
    result_df = streaming.stream_dq_monitor(spark, worked_dir)
    assert collect_sorted_rows(
        result_df.filter("rule_name IN ('dq_valid_amount', 'dq_valid_status')")
    ) == [
        (FIRST_LOAD, "dq_valid_amount", 6, 1, True),
        (FIRST_LOAD, "dq_valid_status", 6, 1, True),
        (SECOND_LOAD, "dq_valid_amount", 1, 1, True),
        (SECOND_LOAD, "dq_valid_status", 1, 0, False),
    ]


def test_top_merchants_keeps_third_place_ties_and_ends_week_on_sunday(spark, tmp_path):
    spend_by_merchant = {"a": 9, "b": 8, "c": 7, "d": 7, "e": 6}
    rows = [
        make_payment(m, usd, "u", m, None, "failed", "2025-03-09")
        for m, usd in spend_by_merchant.items()
    ]
    rows.append(make_payment("next", 99, "u", "e", None, "failed", "2025-03-10"))
    input_dir = write_tables(tmp_path, {"silver_txns": rows})
    result_df = analytics.top_merchants_per_category(spark, input_dir)
    assert collect_sorted_rows(
        result_df.select("week_start", "merchant_name", "spend_rank")
    ) == [
        *((MONDAY, merchant, rank) for merchant, rank in zip("abcd", (1, 2, 3, 3))),
        (date(2025, 3, 10), "e", 1),
    ]


def test_flags_failure_rate_spike_at_three_times_14_day_baseline(spark, tmp_path):
    counts_by_day = {1: (10, 1), 15: (10, 3), 16: (4, 3)}
    rows = [
        make_payment(
            "p",
            1,
            "u",
            "m",
            None,
            "failed" if i < failed_count else "pending",
            date(2025, 3, day),
        )
        for day, (txn_count, failed_count) in counts_by_day.items()
        for i in range(txn_count)
    ]
    result_df = analytics.failure_rate_spikes(
        spark, write_tables(tmp_path, {"silver_txns": rows})
    )
    expected = [(10, 1, 0, 0, False), (10, 3, 10, 1, True), (4, 3, 10, 3, False)]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == expected
