"""Merchant reports: monthly metrics, category rankings, customer overlap and failure spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import cents, percent
from paystrata.functions.measures import failure_count, is_completed, spend
from paystrata.functions.times import month_start, week_start
from paystrata.operators.cooccurrence import top_cooccurring_items
from paystrata.operators.ranking import top_per_group


def monthly_figures(silver: DataFrame) -> DataFrame:
    """Compute monthly spend, customers, new customers, market share and growth per merchant.

    Window functions run on pre-aggregated data, so each window partition holds one row per month
    or one per merchant.
    """
    month = F.col("month_start")
    spend_col = F.col("spend")
    first_month = F.min(month).over(Window.partitionBy("merchant_name", "user_id"))
    market_spend = F.sum(spend_col).over(Window.partitionBy(month))
    month_window = Window.partitionBy("merchant_name").orderBy(
        F.year(month) * 12 + F.month(month)
    )
    prev_month_spend = F.max(spend_col).over(month_window.rangeBetween(-1, -1))
    return (
        silver.groupBy(
            "merchant_name", "user_id", month_start("txn_date").alias("month_start")
        )
        .agg(F.count("*").alias("payments"), spend().alias("spend"))
        .withColumn("is_new", month == first_month)
        .groupBy("merchant_name", month)
        .agg(
            F.sum("payments").alias("txn_count"),
            F.sum(spend_col).alias("spend"),
            F.count("*").alias("unique_users"),
            F.count_if("is_new").alias("new_users"),
        )
        .withColumns({"market": market_spend, "before": prev_month_spend})
        .select(
            "merchant_name",
            month,
            "txn_count",
            cents(spend_col).alias("spend_usd"),
            "unique_users",
            "new_users",
            percent(spend_col, F.col("market"), 2).alias("market_share_pct"),
            percent(spend_col - F.col("before"), F.col("before"), 2).alias(
                "growth_pct"
            ),
        )
    )


def rank_weekly_top_merchants(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` merchants by spend per week and category, including ties."""
    week = week_start("txn_date").alias("week_start")
    totals = silver.groupBy(week, "merchant_category", "merchant_name").agg(
        spend().alias("spend_usd"), F.count("*").alias("txn_count")
    )
    group_keys = ["week_start", "merchant_category"]
    order = [F.desc("spend_usd")]
    return top_per_group(totals, group_keys, order, top_n, "spend_rank", keep_ties=True)


def compute_customer_overlap(
    silver: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each merchant's `top_n` peers by shared customers, with their Jaccard similarity."""
    completed = silver.filter(is_completed())
    union_size = F.col("item_groups") + F.col("partner_groups") - F.col("shared")
    return top_cooccurring_items(
        completed, "user_id", "merchant_name", top_n, min_shared
    ).select(
        F.col("item").alias("merchant_name"),
        F.col("partner").alias("other_merchant"),
        F.col("partner_rank").alias("other_rank"),
        F.col("shared").alias("shared_users"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def failure_spikes(
    silver: DataFrame,
    baseline_days: int = 14,
    factor: int = 3,
    min_failures: int = 3,
    min_baseline: int = 10,
) -> DataFrame:
    """Return merchant-days with failures, flagging rates at least `factor` times the baseline."""
    day_window = Window.partitionBy("merchant_name").orderBy(F.unix_date("txn_date"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    failed = F.col("failed_count")
    baseline = F.col("baseline_txns")
    # Compare rates by cross-multiplying, using a wide decimal type to avoid overflow.
    wide_type = "decimal(38,0)"
    is_elevated = failed.cast(wide_type) * baseline >= (
        F.col("baseline_failed").cast(wide_type) * F.col("txn_count") * factor
    )
    return (
        silver.groupBy("merchant_name", "txn_date")
        .agg(F.count("*").alias("txn_count"), failure_count().alias("failed_count"))
        .withColumn(
            "baseline_txns", F.zeroifnull(F.sum("txn_count").over(baseline_window))
        )
        .withColumn(
            "baseline_failed", F.zeroifnull(F.sum(failed).over(baseline_window))
        )
        .filter(failed > 0)
        .withColumn(
            "is_spike",
            (failed >= min_failures) & (baseline >= min_baseline) & is_elevated,
        )
    )
