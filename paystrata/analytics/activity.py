"""Payment activity reports: hourly profile, spend cube, daily trends and ingestion lag."""

from collections.abc import Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import cents, percent
from paystrata.functions.measures import (
    failure_count,
    is_completed,
    revenue,
    spend,
    sum_if,
)
from paystrata.functions.times import floor_divide
from paystrata.operators.bitsets import BIT_COLUMN, WORD_COLUMNS, with_member_bits
from paystrata.operators.quantiles import order_statistics
from paystrata.operators.reuse import materialize

CUBE_DIMENSIONS = ("merchant_category", "country", "card_type", "is_online")


def compute_hourly_profile(silver: DataFrame) -> DataFrame:
    """Compute volume, spend and failure rate per category, weekday (1 is Monday) and hour."""
    category_txn_count = F.sum("txn_count").over(
        Window.partitionBy("merchant_category")
    )
    weekday = (F.weekday("txn_date") + 1).alias("weekday")
    return (
        silver.groupBy("merchant_category", weekday, "txn_hour")
        .agg(
            F.count("*").alias("txn_count"),
            cents(spend()).alias("spend_usd"),
            percent(failure_count(), F.count("*"), 2).alias("failed_pct"),
        )
        .withColumn(
            "category_share_pct", percent(F.col("txn_count"), category_txn_count, 2)
        )
    )


def slice_cube(
    silver: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Build a cube of payment count, revenue, exact distinct users and failure rate.

    `rolled_up` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from actual
    null values. Users are packed into bitset words before the grouping sets expand the rows.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("payments", "revenue", "failed")]
    user_totals = silver.groupBy(*dimensions, "user_id").agg(
        F.count("*").alias("payments"),
        revenue().alias("revenue"),
        failure_count().alias("failed"),
    )
    masks = product((True, False), repeat=len(dimensions))
    grouping_sets = [[*WORD_COLUMNS, *compress(dimensions, mask)] for mask in masks]
    return (
        with_member_bits(user_totals, "user_id")
        .groupBy(*WORD_COLUMNS, *dimensions)
        .agg(*sum_exprs, F.bit_or(BIT_COLUMN).alias("users"))
        .groupingSets(grouping_sets, *WORD_COLUMNS, *dimensions)
        .agg(
            *sum_exprs,
            F.bit_or("users").alias("users"),
            F.grouping_id().alias("rolled_up"),
        )
        .groupBy(F.col("rolled_up").cast("int"), *dimensions)
        .agg(
            F.sum("payments").alias("txn_count"),
            cents(F.sum("revenue")).alias("revenue_usd"),
            F.sum(F.bit_count("users")).alias("unique_users"),
            percent(F.sum("failed"), F.sum("payments"), 2).alias("failed_pct"),
        )
    )


def compute_daily_trends(silver: DataFrame) -> DataFrame:
    """Compute revenue, running totals, week-over-week change and active users per calendar day.

    Active user counts are exact: each user is counted once per window, on their last active day in
    it. An active day therefore contributes only until the user's next one, which avoids
    duplicating user rows for each window.
    """
    next_active_date = F.lead("txn_date").over(
        Window.partitionBy("user_id").orderBy("txn_date")
    )
    gap_days = F.coalesce(F.datediff(next_active_date, "txn_date"), F.lit(28))
    not_returned_counts = F.array(
        *(F.count_if(F.col("away") > age) for age in range(28))
    )
    daily_totals = materialize(
        silver.groupBy("user_id", "txn_date")
        .agg(revenue().alias("revenue"))
        .withColumn("away", gap_days)
        .groupBy(F.col("txn_date").alias("day"))
        .agg(
            cents(F.sum("revenue")).alias("revenue"),
            not_returned_counts.alias("users_not_back"),
        )
    )
    date_spine = daily_totals.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    age = F.col("age")
    daily_revenue = sum_if(age == 0, "revenue")
    week_ago_revenue = sum_if(age == 7, "revenue")
    return (
        date_spine.select(F.explode("days").alias("txn_date"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .join(daily_totals, F.date_sub("txn_date", age) == F.col("day"), "left")
        .withColumn("revenue", F.zeroifnull("revenue"))
        .withColumn("users", F.zeroifnull(F.get("users_not_back", age)))
        .groupBy("txn_date")
        .agg(
            daily_revenue.alias("daily_revenue_usd"),
            sum_if(age < 7, "revenue").alias("revenue_7d_usd"),
            sum_if(age < F.dayofmonth("txn_date"), "revenue").alias(
                "month_to_date_usd"
            ),
            percent(daily_revenue - week_ago_revenue, week_ago_revenue, 2).alias(
                "week_change_pct"
            ),
            sum_if(age < 7, "users").alias("active_users_7d"),
            F.sum("users").alias("active_users_28d"),
        )
    )


def compute_arrival_lags(
    silver: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Compute daily late-arrival count and revenue, and exact bronze ingestion lag percentiles."""
    lag = F.col("lag")
    payments_with_lag = silver.withColumn(
        "lag", F.unix_seconds("_ingest_timestamp") - F.unix_seconds("txn_timestamp")
    )

    def nearest_rank(size: Column, percentile: int) -> Column:
        return floor_divide(size * percentile + 99, 100)

    rank_fns = {
        "p50_lag_seconds": lambda size: nearest_rank(size, 50),
        "p99_lag_seconds": lambda size: nearest_rank(size, 99),
        "max_lag_seconds": lambda size: size,
    }
    is_late = lag > late_after_seconds
    totals = payments_with_lag.groupBy("txn_date").agg(
        F.count("*").alias("txn_count"),
        F.count_if(is_late).alias("late_count"),
        cents(sum_if(is_late & is_completed(), "amount_usd")).alias("late_revenue_usd"),
    )
    percentiles = order_statistics(
        payments_with_lag, ["txn_date"], lag, rank_fns, band_bits=10
    )
    return totals.join(percentiles, "txn_date")
