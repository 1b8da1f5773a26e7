"""Detect distribution drift that row-level rules miss, such as a day of amounts sent in cents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import utc_date
from paystrata.operators.rules import PASSED_COLUMN
from paystrata.plans.cleaning import flag_rows
from paystrata.plans.policy import DEFAULT_POLICY, Policy
from paystrata.schemas import CURRENCIES, STATUSES

# Bin edges in USD. Each edge is the inclusive lower bound of the next bin.
AMOUNT_BIN_EDGES = (5, 10, 25, 50, 100, 500)


def daily_drift(
    bronze: DataFrame,
    silver: DataFrame,
    threshold: float = 0.2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure amount, currency and status drift from silver for each ingest date's valid payments.

    Uses the population stability index (PSI) over fixed bins and flags values above `threshold`.
    """
    histograms = _histograms()
    baseline = silver.agg(histograms).scalar()
    psi = _population_stability_index(
        F.col("counts"), F.col("history")[F.col("feature")]
    )
    return (
        flag_rows(bronze, policy)
        # Avoid filtering here: predicate pushdown would cause the rows to be parsed twice.
        .groupBy(utc_date("_ingest_timestamp").alias("ingest_date"), PASSED_COLUMN)
        .agg(
            F.count_if(PASSED_COLUMN).alias("day_rows"), histograms.alias("histograms")
        )
        .filter(F.col("day_rows") > 0)
        .withColumn("history", baseline)
        .select("*", F.explode("histograms").alias("feature", "counts"))
        .select("ingest_date", "feature", "day_rows", psi.alias("drift_index"))
        .withColumn("drifted", F.col("drift_index") > threshold)
    )


def _histograms() -> Column:
    """Build an aggregate expression that maps each feature to its bin counts."""
    amount_bin = sum(
        (F.col("amount_usd") >= edge).cast("int") for edge in AMOUNT_BIN_EDGES
    )
    bins = {
        "amount_usd": [
            amount_bin == index for index in range(len(AMOUNT_BIN_EDGES) + 1)
        ],
        "currency": [F.col("currency") == code for code in CURRENCIES],
        "status": [F.col("status") == status for status in STATUSES],
    }
    counts = [F.array(*map(F.count_if, conditions)) for conditions in bins.values()]
    return F.map_from_arrays(F.lit(list(bins)), F.array(*counts))


def _population_stability_index(observed: Column, expected: Column) -> Column:
    terms = F.zip_with(
        _smoothed_proportions(observed),
        _smoothed_proportions(expected),
        lambda p, q: (p - q) * F.ln(p / q),
    )
    return _array_sum(terms)


def _smoothed_proportions(counts: Column) -> Column:
    """Convert counts to proportions, adding 0.5 to each bin to avoid log(0) for empty bins."""
    total = _array_sum(counts) + F.size(counts) * 0.5
    return F.transform(counts, lambda count: (count + 0.5) / total)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
