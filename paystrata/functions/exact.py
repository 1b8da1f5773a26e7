"""Exact arithmetic for money and rates. All rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """Round a decimal amount to two decimal places."""
    return F.round(amount, 2)


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide integers or decimals to `scale` decimal places; null if the denominator is 0.

    Decimal division already rounds its result, so rounding again can cause a double-rounding
    error. Subtracting the remainder first truncates the quotient with one guard digit, so the
    value is rounded exactly once.
    """
    guard_digit_unit = Decimal(1).scaleb(-scale - 1)
    scaled = numerator * F.lit(Decimal(10 ** (scale + 1)))
    truncated = (scaled - scaled % denominator) / denominator
    return F.when(denominator != 0, F.round(truncated * F.lit(guard_digit_unit), scale))


def percent(part: Column, total: Column, scale: int) -> Column:
    """Return `part` as a percentage of `total` to `scale` decimal places; null if `total` is 0."""
    return ratio(part * 100, total, scale)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply this last, after all arithmetic."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
