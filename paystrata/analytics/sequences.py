"""Sequential patterns in a cardholder's payments: duplicate charges, retries and bursts.

The data can be skewed: a pooled account may hold a large share of all payments, and a stuck
terminal may repeat a payment many times with the same timestamp. In both cases, the work is spread
across multiple tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.measures import failure_count, is_completed, is_failed, spend
from paystrata.functions.times import to_micros, seconds_between
from paystrata.operators.joins import lookup_side
from paystrata.operators.ordered import (
    IS_OVERLAP_COLUMN,
    SLICE_COLUMN,
    with_overlapping_slices,
    with_previous,
)

# Payments that match on these columns are treated as the same purchase.
PURCHASE_KEY_COLUMNS = ("user_id", "merchant_name", "currency", "amount")


def repeated_charges(
    silver: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find completed payments that repeat a charge for the same purchase within `max_gap`."""
    charges = silver.filter(is_completed() & F.col("merchant_name").isNotNull())
    order = ("txn_timestamp", "transaction_id")
    gap_micros = F.unix_micros("txn_timestamp") - F.unix_micros(
        "previous.txn_timestamp"
    )
    return (
        with_previous(
            charges.select(*PURCHASE_KEY_COLUMNS, *order, "amount_usd"),
            PURCHASE_KEY_COLUMNS,
            order,
        )
        .filter(gap_micros <= to_micros(max_gap))
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            "user_id",
            "merchant_name",
            "amount_usd",
            seconds_between("previous.txn_timestamp", "txn_timestamp").alias(
                "gap_seconds"
            ),
        )
    )


def retries(silver: DataFrame, max_wait: timedelta = timedelta(hours=1)) -> DataFrame:
    """Match each failed payment to its first completed retry within `max_wait`, if any.

    Failures are rare, so only purchases with a failure are sorted, after being aggregated to one
    row per purchase and timestamp.
    """
    failed_payments = silver.filter(is_failed())
    purchase_hash = F.xxhash64(*PURCHASE_KEY_COLUMNS)
    failed_hashes = lookup_side(
        failed_payments.select(purchase_hash.alias("troubled")).distinct()
    )
    keys = [*PURCHASE_KEY_COLUMNS, "txn_timestamp"]
    attempts = (
        silver.join(failed_hashes, purchase_hash == F.col("troubled"), "left_semi")
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_completed(), F.col("transaction_id"))).alias("completed_id")
        )
    )
    # Sort descending to get an expanding window frame, which Spark evaluates in a single pass.
    lookahead_window = (
        Window.partitionBy(*PURCHASE_KEY_COLUMNS, SLICE_COLUMN)
        .orderBy(F.unix_micros("txn_timestamp").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    retry_candidate = F.when(
        F.isnotnull("completed_id"), F.struct("txn_timestamp", "completed_id")
    )
    wait_micros = F.unix_micros("retry.txn_timestamp") - F.unix_micros("txn_timestamp")
    successful_retries = (
        with_overlapping_slices(attempts, "txn_timestamp", -max_wait)
        .withColumn("retry", F.min(retry_candidate).over(lookahead_window))
        .filter(~F.col(IS_OVERLAP_COLUMN) & (wait_micros <= to_micros(max_wait)))
    )
    return failed_payments.join(successful_retries, keys, "left").select(
        "transaction_id",
        "merchant_name",
        "amount_usd",
        F.col("retry").isNotNull().alias("recovered"),
        F.col("retry.completed_id").alias("retry_id"),
        seconds_between("txn_timestamp", "retry.txn_timestamp").alias("wait_seconds"),
    )


def bursts(
    silver: DataFrame,
    min_payments: int = 5,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return payments where the cardholder has at least `min_payments` in the `lookback` window.

    Payments are pre-aggregated by user and timestamp. Each rolling sum is then the difference of
    two cumulative sums, because Spark would recompute a sliding frame for every row.
    """
    keys = ["user_id", "txn_timestamp"]
    aggs = {
        "window_count": F.count("*"),
        "window_failed": failure_count(),
        "window_usd": spend(),
    }
    timestamp_totals = silver.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    time_window = Window.partitionBy("user_id", SLICE_COLUMN).orderBy("micros")
    running_frame = time_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(lookback) - 1
    )
    rolling_sums = {
        name: F.sum(name).over(running_frame)
        - F.zeroifnull(F.sum(name).over(expired_frame))
        for name in aggs
    }
    alerts = (
        with_overlapping_slices(timestamp_totals, "txn_timestamp", lookback)
        .withColumn("micros", F.unix_micros("txn_timestamp"))
        .withColumns(rolling_sums)
        .filter(~F.col(IS_OVERLAP_COLUMN) & (F.col("window_count") >= min_payments))
    )
    return silver.join(alerts, keys).select("transaction_id", *keys, *aggs)
