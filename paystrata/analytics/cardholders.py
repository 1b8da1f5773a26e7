"""Cardholder reports: spend profiles, cohort retention and revenue concentration."""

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
from paystrata.functions.times import week_start
from paystrata.operators.ordered import with_running_totals
from paystrata.operators.reuse import materialize_with_metrics


def spend_profiles(silver: DataFrame) -> DataFrame:
    """Compute each user's activity, completed spend, online share, failure rate and top category.

    Grouping sets aggregate each user's payments by day, merchant and category in a single scan.
    This spreads skewed keys such as pooled accounts across tasks, and turns the distinct day and
    merchant counts into plain row counts.
    """
    dimensions = ("txn_date", "merchant_name", "merchant_category")
    grouping_sets = [["user_id", dimension] for dimension in dimensions]
    subtotals = silver.groupingSets(grouping_sets, "user_id", *dimensions).agg(
        F.min("txn_timestamp").alias("first_txn"),
        F.max("txn_timestamp").alias("last_txn"),
        F.count("*").alias("payments"),
        F.count_if("is_online").alias("online"),
        failure_count().alias("failed"),
        revenue().alias("revenue"),
        spend().alias("spend"),
    )

    def sum_daily(col_name: str) -> Column:
        return sum_if(F.col("txn_date").isNotNull(), col_name)

    category = F.col("merchant_category")
    spend_desc_key = F.when(category.isNotNull(), F.struct(-F.col("spend"), category))
    return subtotals.groupBy("user_id").agg(
        F.min("first_txn").alias("first_txn"),
        F.max("last_txn").alias("last_txn"),
        sum_daily("payments").alias("txn_count"),
        F.count("txn_date").alias("active_days"),
        F.count("merchant_name").alias("merchant_count"),
        cents(sum_daily("revenue")).alias("completed_usd"),
        percent(sum_daily("online"), sum_daily("payments"), 1).alias("online_pct"),
        percent(sum_daily("failed"), sum_daily("payments"), 2).alias("failed_pct"),
        F.min_by(category, spend_desc_key).alias("top_category"),
    )


def compute_weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first completed payment."""
    cohort_activity, metrics = materialize_with_metrics(
        silver.filter(is_completed())
        .select("user_id", week_start("txn_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users")),
        last_week=F.max("week"),
    )
    last_week = F.lit(metrics["last_week"]).cast("date")
    weeks = F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))
    return (
        cohort_activity.filter(F.col("week") == F.col("cohort_week"))
        .select(
            "cohort_week",
            F.posexplode(weeks).alias("week_offset", "week"),
            F.col("active_users").alias("cohort_users"),
        )
        .join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna({"active_users": 0})
        .withColumn(
            "retention_pct", percent(F.col("active_users"), F.col("cohort_users"), 1)
        )
        .drop("week")
    )


def compute_revenue_concentration(silver: DataFrame) -> DataFrame:
    """Rank all paying users by revenue and compute their cumulative share of total revenue."""
    users = (
        silver.filter(is_completed())
        .groupBy("user_id")
        .agg(spend().alias("revenue_usd"))
    )
    order = [F.desc("revenue_usd"), "user_id"]
    ranked = with_running_totals(
        users, order, {"users": F.lit(1), "revenue": F.col("revenue_usd")}
    )
    return ranked.selectExpr(
        "user_id",
        "revenue_usd",
        "running_users AS user_rank",
        "double(running_revenue) / double(total_revenue) AS cumulative_share",
        "int((10 * running_users + total_users - 1) div total_users) AS decile",
    )
