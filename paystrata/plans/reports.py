"""Management reports. These read the gold marts, so they aggregate already rounded values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.exact import ratio
from paystrata.operators.ranking import top_rows


def top_merchants_by_spend(merchant_mart: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` merchants by total spend across all days, breaking ties by name."""
    totals_df = merchant_mart.groupBy("merchant_name").agg(
        F.sum("total_amount_usd").alias("total_usd"),
        F.sum("total_txn_count").alias("total_txns"),
    )
    sort_order = [F.desc("total_usd"), F.asc_nulls_last("merchant_name")]
    return top_rows(totals_df, sort_order, top_n, "merchant_rank")


def period_summary(kpi_mart: DataFrame) -> DataFrame:
    """Return one row with revenue, volume, the unweighted mean daily failure rate and peak day."""
    peak_sort_key = F.struct(-F.col("daily_revenue_usd"), "txn_date")
    return kpi_mart.agg(
        F.sum("daily_revenue_usd").alias("total_revenue_usd"),
        F.sum("total_transactions").alias("total_transactions"),
        ratio(F.sum("failed_txn_rate_pct"), F.count("*"), 2).alias(
            "avg_failure_rate_pct"
        ),
        F.min_by("txn_date", peak_sort_key).alias("peak_date"),
        F.max("daily_revenue_usd").alias("peak_revenue_usd"),
    )


def business_report(
    merchant_mart: DataFrame, kpi_mart: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top merchants by spend, with the period summary repeated on each row."""
    summary = period_summary(kpi_mart).select(F.struct("*")).scalar()
    top_merchants_df = top_merchants_by_spend(merchant_mart, top_n).withColumnRenamed(
        "total_txns", "txns"
    )
    return top_merchants_df.withColumn("period", summary).select(
        *top_merchants_df.columns, "period.*"
    )
