"""Payment amount distributions and detection of outliers that pass the fixed amount ceiling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import floor_divide, month_start
from paystrata.operators.joins import (
    with_join_hint,
    null_safe_join,
    lookup_side,
    estimate_size_bytes,
)
from paystrata.operators.quantiles import order_statistics
from paystrata.operators.reuse import materialize, materialize_with_metrics

# Amounts have four decimal places, so scaling by this factor yields integers.
_UNITS_PER_DOLLAR = 10_000

# Prevents floating-point error in the logarithm from trimming values exactly on a bound.
_LOG_TOLERANCE = 1e-12


def find_amount_outliers(
    silver: DataFrame, factor: int = 15, min_payments: int = 5
) -> DataFrame:
    """Return payments that exceed `factor` times their merchant's exact median amount."""
    merchant_payments = silver.filter(F.col("merchant_name").isNotNull())
    scaled_amount = (F.col("amount_usd") * _UNITS_PER_DOLLAR).cast("bigint")
    median_rank_fns = {
        "lower": lambda size: F.when(size >= min_payments, floor_divide(size + 1, 2)),
        "upper": lambda size: F.when(size >= min_payments, floor_divide(size + 2, 2)),
    }
    medians = order_statistics(
        merchant_payments, ["merchant_name"], scaled_amount, median_rank_fns
    )
    twice_median = F.col("lower") + F.col("upper")
    return (
        merchant_payments.join(lookup_side(medians), "merchant_name")
        .filter(2 * scaled_amount > factor * twice_median)
        .select(
            "transaction_id",
            "merchant_name",
            "amount_usd",
            (twice_median / (2 * _UNITS_PER_DOLLAR)).alias("median_usd"),
            (2 * scaled_amount / twice_median).alias("times_median"),
        )
    )


def compute_monthly_quantiles(silver: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per category and month, with `1 / accuracy` rank error."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("amount_usd").cast("double"), probabilities, accuracy
    )
    return silver.groupBy(
        "merchant_category", month_start("txn_date").alias("month_start")
    ).agg(
        F.count("*").alias("txn_count"),
        *(
            estimates[i].alias(f"p{percentile}_usd")
            for i, percentile in enumerate(percentiles)
        ),
    )


def compute_trimmed_ceilings(silver: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute an amount ceiling per category by sigma clipping log amounts at `num_stddevs`.

    Silver is scanned once and aggregated to counts per distinct amount. A category's retained
    amounts always form a contiguous range, so each iteration only has to narrow that range.
    Categories that have converged are excluded from later iterations.
    """
    keys = ["merchant_category"]
    amount_counts = materialize(
        silver.groupBy(*keys, "amount_usd")
        .count()
        .withColumn("log", F.ln("amount_usd"))
    )
    inliers = amount_counts.selectExpr(
        "*", "0 AS rounds", "0D AS mean", "bigint(NULL) AS payments"
    )
    converged_dfs = []
    while True:
        ranges = _trim_ranges(inliers, num_stddevs)
        ranges, metrics = materialize_with_metrics(
            ranges, trimming=F.count_if("trims"), size=estimate_size_bytes(ranges)
        )
        converged_dfs.append(ranges.filter(~F.col("trims")))
        if not metrics["trimming"]:
            break
        unconverged = with_join_hint(ranges.filter("trims"), metrics["size"])
        inliers = null_safe_join(amount_counts, unconverged, keys).filter(
            "log BETWEEN low AND high"
        )
    return reduce(DataFrame.union, converged_dfs).select(
        *keys,
        "rounds",
        "kept_count",
        (F.col("payments") - F.col("kept_count")).alias("removed_count"),
        F.exp(F.col("mean") + F.col("reach")).alias("ceiling_usd"),
    )


def _trim_ranges(inliers: DataFrame, num_stddevs: float) -> DataFrame:
    """Run one clipping iteration, centring sums on the previous mean for numerical stability."""
    offset = F.col("log") - F.col("mean")
    count = F.sum("count")
    mean_offset = F.sum(offset * F.col("count")) / count
    variance = F.greatest(
        F.sum(offset**2 * F.col("count")) / count - mean_offset**2, F.lit(0.0)
    )
    has_variance = F.min("log") < F.max("log")
    moments = inliers.groupBy("merchant_category").agg(
        F.max("rounds").alias("rounds"),
        F.coalesce(F.max("payments"), count).alias("payments"),
        count.alias("kept_count"),
        F.when(has_variance, F.max("mean") + mean_offset)
        .otherwise(F.min("log"))
        .alias("mean"),
        F.when(has_variance, num_stddevs * F.sqrt(variance))
        .otherwise(0.0)
        .alias("reach"),
        F.min("log").alias("least"),
        F.max("log").alias("most"),
    )
    low = F.greatest("least", F.col("mean") - F.col("reach") - _LOG_TOLERANCE)
    high = F.least("most", F.col("mean") + F.col("reach") + _LOG_TOLERANCE)
    clipped = (low > F.col("least")) | (high < F.col("most"))
    return moments.withColumns(
        {
            "low": low,
            "high": high,
            "trims": clipped,
            "rounds": F.col("rounds") + clipped.cast("int"),
        }
    )
