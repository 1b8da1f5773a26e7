"""Entry points that train and score each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.exact import cast_decimals_to_double
from paystrata.models.anomalies import score_anomalies
from paystrata.models.categories import predict_categories
from paystrata.models.failure_risk import score_failure_risk
from paystrata.models.forecast import forecast_categories
from paystrata.models.inflation import score_inflation
from paystrata.models.segments import segment_users
from paystrata.sources.inputs import read_input

FIRST_SCORED_DAY = date(2025, 3, 1)
FIRST_FORECAST_DAY = date(2025, 3, 18)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of payments from March onward, training on earlier months.

    Uses only features available at payment time, so pending payments can be scored too.
    """
    return score_failure_risk(_read_silver(spark, data_dir), FIRST_SCORED_DAY)


def inflated_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each amount was entered far too high, from March onward.

    Trains on a small set of manually reviewed payments. The scores prioritize further reviews.
    """
    reviews_df = read_input(spark, data_dir, "amount_reviews")
    return score_inflation(_read_silver(spark, data_dir), reviews_df, FIRST_SCORED_DAY)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for payments from March onward and for earlier uncategorized payments.

    Word and substring features of the merchant name generalize to unseen merchants.
    """
    return predict_categories(_read_silver(spark, data_dir), FIRST_SCORED_DAY)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cardholder's spending features and assign one of five segments.

    The features are payment frequency, amount, online share and night-time share.
    """
    return segment_users(_read_silver(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual payments and revenue per category for the quarter's last two weeks.

    The model trains only on earlier days, so comparing the two shows out-of-sample accuracy.
    """
    return cast_decimals_to_double(
        forecast_categories(_read_silver(spark, data_dir), FIRST_FORECAST_DAY)
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain how anomalous each payment is for its cardholder and merchant.

    The model is unsupervised. Sort by `anomaly_score` to prioritize payments for review.
    """
    return cast_decimals_to_double(score_anomalies(_read_silver(spark, data_dir)))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_txns")
