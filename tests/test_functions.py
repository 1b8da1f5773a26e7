"""Tests for column expressions: exact arithmetic, parsing, time and the landing file format."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystrata.functions import csv_text, times
from paystrata.functions.exact import cents, percent, ratio
from paystrata.functions.parsing import parse_amount, parse_flag, parse_timestamp
from paystrata.functions.sql_text import quoted
from paystrata.schemas import MONEY_TYPE
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows


def evaluate(spark, column_fn, inputs, input_type="string"):
    """Apply a single-column function and return a dict mapping each input to its output."""
    df = make_df(spark, {"position": "int", "input": input_type}, enumerate(inputs))
    outputs = collect_sorted_rows(
        df.select("position", column_fn(F.col("input")).alias("output"))
    )
    return {value: output for value, (_, output) in zip(inputs, outputs)}


def test_cents_rounds_half_away_from_zero(spark):
    cases = {"1.005": "1.01", "2.675": "2.68", "-1.005": "-1.01", "1.0049": "1.00"}
    expected = {Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()}
    assert evaluate(spark, cents, expected, MONEY_TYPE) == expected


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**13)), min_size=40
    )
)
def test_ratio_matches_rounded_exact_fraction(spark, pairs):
    rows = [(Decimal(units).scaleb(-4), count) for units, count in pairs]
    totals_df = make_df(spark, {"total": "decimal(28,4)", "n": "bigint"}, rows)
    for total, count, mean in totals_df.select(
        "*", ratio(F.col("total"), F.col("n"), 2)
    ).collect():
        hundredths = int(abs(Fraction(total)) * 100 / count + Fraction(1, 2))
        assert mean == Decimal(hundredths).scaleb(-2).copy_sign(total)


def test_ratio_rounds_down_just_below_half_with_large_denominator(spark):
    total = F.lit(Decimal("1004999999999.9999")).cast("decimal(28,4)")
    assert spark.range(1).select(ratio(total, F.lit(10**12), 2)).first()[
        0
    ] == Decimal("1.00")


def test_percent_supports_quotient_exceeding_64_bits(spark):
    part, total = (
        F.lit(Decimal(text)).cast("decimal(28,4)") for text in ("1e14", "0.0001")
    )
    assert spark.range(1).select(percent(part, total, 2)).first()[0] == 10**20


def test_parse_flag_trims_whitespace_but_rejects_control_characters(spark):
    expected = {"\x0btrue\r": True, "\x01true": None, "no\x00": None, "\x7fy": None}
    assert evaluate(spark, parse_flag, expected) == expected


def test_percent_returns_null_for_zero_or_null_denominator(spark):
    actual = evaluate(
        spark, lambda total: percent(F.lit(1), total, 1), [0, 16, 3, None], "bigint"
    )
    assert actual == {0: None, 16: Decimal("6.3"), 3: Decimal("33.3"), None: None}


def test_parse_amount(spark):
    valid_cases = {
        " 1.5 ": "1.5",
        "\t+.5": "0.5",
        "1e3": "1000",
        "-1.00005": "-1.0001",
        "99999999999999.9999": "99999999999999.9999",
        "0e50": "0",
        "1e-20000000": "0",
    }
    invalid_inputs = [
        "",
        "NaN",
        "abc",
        "$4.5",
        "4,5",
        "1d",
        "١٢",
        "1\xa0",
        "1e14",
        "1e99999999",
        None,
    ]
    expected = {text: Decimal(n) for text, n in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(spark, parse_amount, expected) == expected


def test_parse_flag(spark):
    expected = (
        dict.fromkeys(["True", "t", " YES ", "y", "1"], True)
        | dict.fromkeys(["False", "f\t", "no", "N", "0"], False)
        | dict.fromkeys(["maybe", "", "2", None])
    )
    assert evaluate(spark, parse_flag, expected) == expected


def test_parse_timestamp_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2025-1-1 0:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        None,
    ]
    expected = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_timestamp, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_utc_date_and_hour_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    inputs = ["2025-03-09 02:30:00", "1969-12-31 23:59:59"]
    dates = evaluate(spark, lambda text: times.utc_date(parse_timestamp(text)), inputs)
    hours = evaluate(spark, lambda text: times.utc_hour(parse_timestamp(text)), inputs)
    assert list(dates.values()) == [date(2025, 3, 9), date(1969, 12, 31)]
    assert list(hours.values()) == [2, 23]


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    expected = {
        at("1970-01-01", seconds): seconds // 60
        for seconds in (-61, -60, -1, 0, 59, 60)
    }
    minute = timedelta(minutes=1)
    assert (
        evaluate(spark, lambda t: times.time_bucket(t, minute), expected, "timestamp")
        == expected
    )


def test_field_count(spark):
    expected = {
        "a": 1,
        "a,,": 3,
        '"a,b",c': 2,
        r'"a\",b",c': 2,
        r'"a\\",b': 2,
        'a"b,c"d': 2,
        ' "a,b"': 2,
        '"a"x,"",': 3,
        '"' + r"\"," * 50_000 + '",z': 2,
        'a,"b': None,
        r'a,"b\"': None,
    }
    assert evaluate(spark, csv_text.field_count, expected) == expected


def test_header_names(spark):
    expected = {
        'a,"b,c",, d': ["a", "b,c", "", " d"],
        "": [""],
        'a,"b,c': ["a", '"b,c'],
    }
    assert evaluate(spark, csv_text.header_names, expected) == expected


def test_is_data_file(spark):
    expected = dict.fromkeys(["a.csv", "x/y_z/a.b.csv"], True) | dict.fromkeys(
        ["_a.csv", "x/.a.csv", "x/_y/a.csv", "a.CSV", "a.csv.gz", "x/.csv"], False
    )
    assert evaluate(spark, csv_text.is_data_file, expected) == expected


def test_quoted_string_round_trips_through_sql(spark):
    text = "it's a \\n \\' \"trap\"\n"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
