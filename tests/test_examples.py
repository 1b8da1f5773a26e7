"""Hand-computed examples covering each report's boundary conditions. All payments are synthetic."""

from datetime import date
from decimal import Decimal

from paystrata import schemas
from paystrata.analytics import (
    activity,
    amounts,
    cardholders,
    currencies,
    merchants,
    sequences,
)
from paystrata.plans import statuses
from tests.builders import (
    at,
    make_df,
    status_change,
    make_status_changes_df,
    payment,
    make_silver_df,
)
from tests.compare import collect_sorted_rows

LATE_EVENING = "2025-03-03 23:59"


def after(transaction_id, seconds, **overrides):
    return payment(transaction_id, txn_timestamp=at(LATE_EVENING, seconds), **overrides)


def make_payment_on(day, usd=10, **overrides):
    return payment(f"p{day}", usd, txn_timestamp=at(f"2025-{day}"), **overrides)


def test_repeated_charges_match_previous_charge_within_two_minutes(spark):
    identical_charges = [
        after("b", 0),
        after("a", 0),
        after("c", 120),
        after("d", 240.5),
    ]
    other_charges = [after("dearer", 1, usd=11), after("failed", 1, status="failed")]
    result_df = sequences.repeated_charges(
        make_silver_df(spark, *identical_charges, *other_charges)
    )
    assert collect_sorted_rows(
        result_df.select("transaction_id", "previous_id", "gap_seconds")
    ) == [
        ("b", "a", 0),
        ("c", "b", 120),
    ]


def test_retry_is_strictly_after_failure_and_within_one_hour(spark):
    offsets = {"too early": -3600.5, "in time": -3600, "shares it": -0.5, "at once": 0}
    failed = [
        after(txn_id, seconds, status="failed") for txn_id, seconds in offsets.items()
    ]
    result_df = sequences.retries(
        make_silver_df(spark, *failed, after("z", 0), after("y", 0))
    )
    assert collect_sorted_rows(
        result_df.select("transaction_id", "retry_id", "wait_seconds")
    ) == [
        ("at once", None, None),
        ("in time", "y", 3600),
        ("shares it", "y", 0),
        ("too early", None, None),
    ]


def test_ten_minute_burst_window_has_inclusive_bounds(spark):
    offsets = {"a": 0, "b": 1, "c": 300, "d": 600, "e": 600, "f": 601.5}
    result_df = sequences.bursts(
        make_silver_df(spark, *(after(*pair) for pair in offsets.items()))
    )
    assert collect_sorted_rows(result_df.select("transaction_id", "window_count")) == [
        ("d", 5),
        ("e", 5),
    ]


def test_outlier_is_strictly_above_fifteen_times_median(spark):
    usd_amounts = ["1", "1", "1", "2", "22.5", "22.5001"]
    result_df = amounts.find_amount_outliers(
        make_silver_df(spark, *(payment(usd, usd) for usd in usd_amounts))
    )
    assert collect_sorted_rows(result_df.select("transaction_id", "median_usd")) == [
        ("22.5001", 1.5)
    ]


def test_daily_trends_count_distinct_users_over_seven_day_window(spark):
    silver_df = make_silver_df(
        spark,
        make_payment_on("01-30"),
        make_payment_on("01-31"),
        make_payment_on("02-07", 15, user_id="other"),
    )
    daily_rows = collect_sorted_rows(activity.compute_daily_trends(silver_df))
    assert len(daily_rows) == 9
    assert daily_rows[-2:] == [
        (date(2025, 2, 6), 0, 10, 0, -100, 1, 1),
        (date(2025, 2, 7), 15, 15, 15, 50, 1, 2),
    ]


def test_cube_distinguishes_totals_from_null_values(spark):
    silver_df = make_silver_df(spark, payment("a"), payment("b", country=None))
    cube_df = activity.slice_cube(silver_df, ["country"]).drop(
        "revenue_usd", "failed_pct"
    )
    assert collect_sorted_rows(cube_df) == [
        (0, "US", 1, 1),
        (0, None, 1, 1),
        (1, None, 2, 1),
    ]


def test_cohort_retention_includes_weeks_without_payments(spark):
    silver_df = make_silver_df(
        spark,
        make_payment_on("03-02"),
        make_payment_on("02-24", user_id="once"),
        make_payment_on("03-10"),
    )
    result_df = cardholders.compute_weekly_retention(silver_df).select(
        "week_offset", "retention_pct"
    )
    assert collect_sorted_rows(result_df) == [(0, 100), (1, 0), (2, 50)]


def test_monthly_growth_requires_consecutive_months(spark):
    silver_df = make_silver_df(
        spark,
        make_payment_on("01-31", 8),
        make_payment_on("02-01", 10),
        make_payment_on("04-01", 5),
    )
    result_df = merchants.monthly_figures(silver_df).select(
        "month_start", "new_users", "growth_pct"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (1, None),
        (0, 25),
        (0, None),
    ]


def test_weekend_payment_uses_corrected_friday_fx_rate(spark):
    friday = date(2025, 2, 28)
    saturday = date(2025, 3, 1)
    rates = [
        ("EUR", friday, Decimal("9"), at("2025-02-28")),
        ("EUR", friday, Decimal("1.1005"), at("2025-04-01")),
        ("EUR", saturday, None, at("2025-03-01")),
    ]
    silver_df = make_silver_df(
        spark,
        make_payment_on("02-27", currency="EUR"),
        make_payment_on("03-02", currency="EUR"),
    )
    result_df = currencies.revalue_payments(
        silver_df, make_df(spark, schemas.FX_RATES, rates)
    )
    assert collect_sorted_rows(result_df.select("rate_date", "dated_usd")) == [
        (friday, Decimal("11.01")),
        (None, None),
    ]


def test_pending_balance_tracks_reopened_payment(spark):
    silver_df = make_silver_df(spark, payment("p", status="pending"))
    status_by_day = {
        "02": "failed",
        "04": "completed",
        "06": "pending",
        "07": "pending",
    }
    changes = [
        status_change(int(day), "p", status, at(f"2025-03-{day}"))
        for day, status in status_by_day.items()
    ]
    periods_df = statuses.status_periods(
        silver_df, make_status_changes_df(spark, *changes)
    )
    assert collect_sorted_rows(statuses.pending_balance(silver_df, periods_df)) == [
        (date(2025, 3, 3), 1, 0, 1, 10),
        (date(2025, 3, 4), 0, 1, 0, 0),
        (date(2025, 3, 5), 0, 0, 0, 0),
        (date(2025, 3, 6), 1, 0, 1, 10),
    ]
