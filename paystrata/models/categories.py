"""Predict a payment's category from its merchant name, amount bucket and channel.

The model is a few count tables, so training is a single aggregation of the payments, and each
distinct feature combination is scored once, however many payments share it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.models.features import amount_bucket, with_normalized_merchant
from paystrata.operators.joins import null_safe_join, lookup_side
from paystrata.operators.reuse import materialize

_DETAIL_COLUMNS = ("band", "is_online")
_FEATURE_COLUMNS = ("merchant", *_DETAIL_COLUMNS)

_CHAR_NGRAM_LENGTH = 5
# Votes from similar names carry the weight of this many payments with an exact name match.
_SIMILARITY_WEIGHT = 1.5
# Scores are relative to these floors, below which support is negligible.
_NAME_FLOOR = 0.02
_DETAIL_FLOOR = 0.05


def predict_categories(silver: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on categorised payments before `cutoff_date` and predict the category of all others."""
    category = F.col("merchant_category")
    payments = with_normalized_merchant(silver).withColumns(
        {
            "band": amount_bucket(),
            "label": F.when(F.col("txn_date") < cutoff_date, category),
        }
    )
    counts = materialize(payments.groupBy(*_FEATURE_COLUMNS, "label").count())
    train_counts = counts.filter(F.col("label").isNotNull())
    to_score = counts.filter(F.col("label").isNull()).select(*_FEATURE_COLUMNS)

    name_scores = to_score.join(
        _compute_name_scores(train_counts, to_score.select("merchant").distinct()),
        "merchant",
    )
    detail_scores = null_safe_join(
        to_score, _compute_detail_scores(train_counts), _DETAIL_COLUMNS
    )
    predictions = _top_weighted_label(
        name_scores.unionByName(detail_scores), _FEATURE_COLUMNS, "evidence"
    )
    majority_label = _top_weighted_label(train_counts, (), "count").scalar()
    predicted_category = F.coalesce("best", majority_label).alias("predicted_category")
    unlabelled = payments.filter(F.col("label").isNull())
    scored = null_safe_join(
        unlabelled, lookup_side(predictions), _FEATURE_COLUMNS, "left"
    )
    return scored.select("transaction_id", category, predicted_category)


def _compute_name_scores(train_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Score each name and label from exact matches and from names sharing words or n-grams."""
    exact_support = train_counts.groupBy("merchant", "label").agg(
        F.sum("count").alias("support")
    )
    # Each name gets one vote, so that a high-volume merchant doesn't dominate its name's features.
    votes = (
        exact_support.withColumn(
            "vote", _share_of_total("support", "merchant", doubt=0.5)
        )
        .select(
            F.explode(_extract_name_features(F.col("merchant"))).alias("clue"),
            "label",
            "vote",
        )
        .groupBy("clue", "label")
        .agg(F.sum("vote").alias("vote"))
        # Heavily down-weight ambiguous features, whose votes are split across labels.
        .withColumn("vote", _share_of_total("vote", "clue", doubt=1.0) ** 3)
    )
    fuzzy_support = (
        names.withColumn("clue", F.explode(_extract_name_features(F.col("merchant"))))
        .join(votes, "clue")
        .groupBy("merchant", "label")
        .agg(F.sum("vote").alias("support"))
        .withColumn(
            "support",
            _SIMILARITY_WEIGHT * _share_of_total("support", "merchant", doubt=0.1),
        )
    )
    score = F.log1p(F.sum("support") / _NAME_FLOOR).alias("evidence")
    return (
        exact_support.unionByName(fuzzy_support).groupBy("merchant", "label").agg(score)
    )


def _compute_detail_scores(train_counts: DataFrame) -> DataFrame:
    """Score each amount bucket and channel pair by its relative frequency within each label."""
    counts = train_counts.groupBy(*_DETAIL_COLUMNS, "label").agg(
        F.sum("count").alias("count")
    )
    score = F.log1p(_share_of_total("count", "label", doubt=10) / _DETAIL_FLOOR)
    return counts.select(*_DETAIL_COLUMNS, "label", score.alias("evidence"))


def _extract_name_features(name: Column) -> Column:
    """Extract a name's words and its overlapping character n-grams, which are robust to typos."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{_CHAR_NGRAM_LENGTH}}}))."), 1
    )
    return F.array_union(F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0), ngrams)


def _share_of_total(value_col: str, group_key: str, doubt: float) -> Column:
    """Return a row's share of its group total, smoothed by adding `doubt` to the denominator."""
    return F.col(value_col) / (
        F.sum(value_col).over(Window.partitionBy(group_key)) + doubt
    )


def _top_weighted_label(
    df: DataFrame, keys: tuple[str, ...], weight_col: str
) -> DataFrame:
    # Round away the effect of float summation order, so that ties break deterministically by label.
    totals = df.groupBy(*keys, "label").agg(
        F.round(F.sum(weight_col), 9).alias("total")
    )
    top_label = F.min_by("label", F.struct(-F.col("total"), "label"))
    return totals.groupBy(*keys).agg(top_label.alias("best"))
