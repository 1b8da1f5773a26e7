"""Payment features, including aggregates by category, merchant and cardholder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.analytics.identities import normalize_merchant_name
from paystrata.operators.joins import null_safe_join, lookup_side

# Log amount residuals are clipped to this bound before averaging, so that a few amounts entered
# a hundred times too high don't skew the group mean.
_MAX_DEVIATION = 2.0


def with_normalized_merchant(payments: DataFrame) -> DataFrame:
    """Add `merchant`, a normalised name that merges trivial spelling variants."""
    return payments.withColumn(
        "merchant", F.trim(normalize_merchant_name("merchant_name"))
    )


def amount_bucket() -> Column:
    """Bucket the payment amount by the floor of its natural logarithm."""
    return F.floor(F.ln("amount_usd"))


def with_leave_one_out_mean(
    df: DataFrame, key: str, value: Column, prior_weight: float, output_col: str
) -> DataFrame:
    """Add the mean of `value` over the other rows with the same key, as `output_col`.

    Excluding a row's own value prevents target leakage. Each group is smoothed with `prior_weight`
    pseudo-observations of value 0, which shrinks the means of small groups towards zero.
    """
    with_value = df.withColumn("own", value.cast("double"))
    group_stats = with_value.groupBy(key).agg(
        F.sum("own").alias("peer_sum"), F.count("own").alias("peers")
    )
    n_others = F.col("peers") - F.col("own").isNotNull().cast("int")
    mean = (F.zeroifnull("peer_sum") - F.zeroifnull("own")) / (n_others + prior_weight)
    joined = null_safe_join(with_value, lookup_side(group_stats), [key])
    return joined.withColumn(output_col, mean).drop("own", "peer_sum", "peers")


def with_amount_residual(silver: DataFrame) -> DataFrame:
    """Add `merchant` and `excess`, the log ratio of a payment's amount to its expected amount.

    The expectation starts from the category's mean log amount, and is then adjusted by the mean
    residual of the merchant, followed by that of the cardholder.
    """
    payments = with_normalized_merchant(silver).withColumn("excess", F.ln("amount_usd"))
    residual = F.col("excess")
    clipped = F.greatest(
        F.least(residual, F.lit(_MAX_DEVIATION)), F.lit(-_MAX_DEVIATION)
    )
    levels = [
        ("merchant_category", residual, 0.01),
        ("merchant", clipped, 1),
        ("user_id", clipped, 3),
    ]
    for key, value, prior_weight in levels:
        payments = with_leave_one_out_mean(payments, key, value, prior_weight, "usual")
        payments = payments.withColumn("excess", residual - F.col("usual"))
    return payments.drop("usual")
