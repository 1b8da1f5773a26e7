"""Detect amounts inflated by data entry errors, using manual reviews as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.models.features import with_amount_residual
from paystrata.models.logistic import fit_classifier


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed payment, as `reviewed_inflated`."""
    latest_verdict = F.max_by("is_inflated", F.struct("reviewed_at", "review_id"))
    decided_reviews = reviews.filter(F.col("is_inflated").isNotNull())
    return decided_reviews.groupBy("transaction_id").agg(
        latest_verdict.alias("reviewed_inflated")
    )


def score_inflation(
    silver: DataFrame, reviews: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on reviewed payments before `cutoff_date` and score all payments on or after it.

    The features are hinge functions of how far the log amount exceeds that expected for its
    merchant and cardholder, so the model learns the decision boundary's location and steepness.
    """
    in_scoring_period = F.col("txn_date") >= cutoff_date
    features = {
        f"excess_over_{knot}": F.round(
            F.greatest(F.col("excess") - knot, F.lit(0.0)), 1
        )
        for knot in range(4)
    }
    payments = (
        with_amount_residual(silver)
        .withColumns(features)
        .join(get_latest_verdicts(reviews), "transaction_id", "left")
    )
    classifier = fit_classifier(
        payments.filter(~in_scoring_period), list(features), "reviewed_inflated"
    )
    probability = classifier.probability().alias("inflated_probability")
    return payments.filter(in_scoring_period).select(
        "transaction_id", "reviewed_inflated", probability
    )
