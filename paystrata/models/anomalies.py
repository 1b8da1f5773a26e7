"""Unsupervised anomaly scoring, used to prioritise payments for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.models.features import with_amount_residual
from paystrata.operators.joins import null_safe_join, lookup_side
from paystrata.operators.reuse import materialize_with_metrics

# Log amount residuals are assumed to follow Student's t with this many degrees of freedom.
_DEGREES_OF_FREEDOM = 8
_MIN_SCALE = 0.05


def score_anomalies(silver: DataFrame) -> DataFrame:
    """Return every payment with its `anomaly_score`, the three components, and the `main_reason`.

    Each component is a surprisal (negative log-likelihood), so they can be summed. They cover the
    amount given merchant and cardholder; country, currency and time of day given the cardholder;
    and the channel given the merchant.
    """
    output_cols = (
        "transaction_id",
        "user_id",
        "merchant_name",
        "txn_timestamp",
        "amount_usd",
    )
    feature_cols = (
        "merchant",
        "country",
        "currency",
        F.expr("txn_hour div 6 AS daytime"),
        "is_online",
    )
    payments, metrics = materialize_with_metrics(
        with_amount_residual(silver).select(*output_cols, *feature_cols, "excess"),
        scale=F.avg(F.abs("excess")),
    )
    scaled_residual = F.col("excess") / max(metrics["scale"] or 0, _MIN_SCALE)
    amount_surprisal = (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(scaled_residual**2 / _DEGREES_OF_FREEDOM)
    )
    cardholder_cols = ["country", "currency", "daytime"]
    scored = payments.withColumn("amount_surprise", amount_surprisal)
    scored = _with_surprisal(
        scored, payments, "user_id", cardholder_cols, "cardholder_surprise"
    )
    scored = _with_surprisal(
        scored, payments, "merchant", ["is_online"], "merchant_surprise"
    )

    components = {
        name: F.col(f"{name}_surprise") for name in ("amount", "cardholder", "merchant")
    }
    largest = F.greatest(*components.values())
    reason = F.coalesce(
        *(F.when(score == largest, name) for name, score in components.items())
    )
    return scored.select(
        *output_cols,
        F.round(F.col("amount_usd") / F.exp("excess"), 2).alias("expected_usd"),
        *components.values(),
        sum(components.values()).alias("anomaly_score"),
        reason.alias("main_reason"),
    )


def _with_surprisal(
    df: DataFrame,
    history: DataFrame,
    entity_key: str,
    feature_cols: list[str],
    output_col: str,
) -> DataFrame:
    """Add the surprisal of a row's features given its entity. An entity's only payment scores 0."""

    def count_payments(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(entity_key, *keys))

    # The windows run over each entity's distinct feature combinations, not over its payments.
    surprisal = sum(
        F.ln(count_payments() / count_payments(feature)) for feature in feature_cols
    )
    combinations = (
        history.groupBy(entity_key, *feature_cols)
        .count()
        .withColumn(output_col, surprisal)
        .drop("count")
    )
    return null_safe_join(df, lookup_side(combinations), [entity_key, *feature_cols])
