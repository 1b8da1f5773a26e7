"""Distinct user sketches that can be merged across days and merchants without rescanning silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import month_start

# A sketch has at most 2 ** 14 one-byte registers, giving a standard error of 0.8%.
SKETCH_BITS = 14

# Grain names, indexed by the cube's grouping id.
GRAINS = ["merchant_month", "merchant", "month", "total"]


def build_user_sketches(silver: DataFrame, precision: int = SKETCH_BITS) -> DataFrame:
    """Compute the payment count and a HyperLogLog sketch of users per merchant and day."""
    return silver.groupBy("merchant_name", "txn_date").agg(
        F.count("*").alias("txn_count"),
        # Hash the id first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("users"),
    )


def estimate_users_by_grain(sketches: DataFrame) -> DataFrame:
    """Roll up payment counts and estimated users by merchant-month, merchant, month and overall."""
    agg_exprs = [
        F.sum("txn_count").alias("txn_count"),
        F.hll_union_agg("users").alias("users"),
    ]
    return (
        sketches.groupBy("merchant_name", month_start("txn_date").alias("month_start"))
        .agg(*agg_exprs)
        .cube("merchant_name", "month_start")
        .agg(F.lit(GRAINS)[F.grouping_id()].alias("grain"), *agg_exprs)
        .withColumn("approx_users", F.hll_sketch_estimate("users"))
        .select("grain", "merchant_name", "month_start", "txn_count", "approx_users")
    )
