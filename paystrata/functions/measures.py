"""Predicates and aggregates over cleaned payments, shared by all marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed() -> Column:
    """Check whether a payment completed."""
    return F.col("status") == "completed"


def is_failed() -> Column:
    """Check whether a payment failed."""
    return F.col("status") == "failed"


def is_pending() -> Column:
    """Check whether a payment is pending settlement."""
    return F.col("status") == "pending"


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition; 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def revenue() -> Column:
    """Sum completed payments in USD, without rounding. Use `spend` to include all statuses."""
    return sum_if(is_completed(), "amount_usd")


def spend() -> Column:
    """Sum payments of all statuses in USD, without rounding."""
    return F.sum("amount_usd")


def failure_count() -> Column:
    """Count failed payments."""
    return F.count_if(is_failed())
