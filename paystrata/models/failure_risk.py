"""Predict a payment's failure probability from features known at transaction time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.measures import is_failed, is_pending
from paystrata.models.features import (
    amount_bucket,
    with_normalized_merchant,
    with_leave_one_out_mean,
)
from paystrata.models.logistic import fit_classifier


def score_failure_risk(silver: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on settled payments before `cutoff_date` and score all payments on or after it.

    Besides the payment's own attributes, the features include the merchant's historical failure
    rate in excess of its category's rate.
    """
    in_scoring_period = F.col("txn_date") >= cutoff_date
    payments = (
        with_normalized_merchant(silver)
        .withColumn("is_failed", F.when(~is_pending(), is_failed()))
        .withColumn("taught", F.when(~in_scoring_period, F.col("is_failed")))
    )
    label = F.col("taught").cast("int")
    payments = with_leave_one_out_mean(
        payments, "merchant_category", label, 1, "category_rate"
    )
    payments = with_leave_one_out_mean(
        payments, "merchant", label - F.col("category_rate"), 50, "merchant_surplus"
    )
    features = {
        "category": F.col("merchant_category"),
        "card": F.lower(F.trim("card_type")),
        "place": F.col("country"),
        "online": F.col("is_online").cast("string"),
        "night": (F.col("txn_hour") < 6).cast("int"),
        "band": amount_bucket().cast("string"),
        "magnitude": amount_bucket(),
        "merchant_risk": F.round(F.col("merchant_surplus") * 50) / 2,
    }
    payments = payments.withColumns(features)
    classifier = fit_classifier(payments, list(features), "taught", penalty=5.0)
    probability = classifier.probability().alias("failure_probability")
    return payments.filter(in_scoring_period).select(
        "transaction_id", "is_failed", probability
    )
