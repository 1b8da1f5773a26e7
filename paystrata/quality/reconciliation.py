"""Reconcile the gold marts with the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.measures import spend


def reconcile_marts(
    silver: DataFrame, merchant_mart: DataFrame, kpi_mart: DataFrame
) -> DataFrame:
    """Compare daily payment counts in silver and each mart, and report the USD rounding difference.

    A date missing from any of the three tables is included and reported as a mismatch.
    """
    silver_totals = silver.groupBy("txn_date").agg(
        F.count("*").alias("silver_rows"), spend().alias("silver_usd")
    )
    merchant_totals = merchant_mart.groupBy("txn_date").agg(
        F.sum("total_txn_count").alias("merchant_mart_txns"),
        F.sum("total_amount_usd").alias("merchant_mart_usd"),
    )
    kpi_totals = kpi_mart.groupBy("txn_date").agg(
        F.sum("total_transactions").alias("kpi_mart_txns")
    )
    silver_count = F.col("silver_rows")
    counts_match = silver_count.eqNullSafe(
        F.col("merchant_mart_txns")
    ) & silver_count.eqNullSafe(F.col("kpi_mart_txns"))
    return (
        silver_totals.join(merchant_totals, "txn_date", "full")
        .join(kpi_totals, "txn_date", "full")
        .select(
            "txn_date",
            "silver_rows",
            "merchant_mart_txns",
            "kpi_mart_txns",
            "silver_usd",
            "merchant_mart_usd",
            (F.col("merchant_mart_usd") - F.col("silver_usd")).alias(
                "rounding_gap_usd"
            ),
            counts_match.alias("counts_match"),
        )
    )
