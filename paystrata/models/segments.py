"""Cluster cardholders by payment frequency, amount, channel and time of day."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.reuse import materialize_with_metrics

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12
_MAX_ATTEMPTS = 10


def segment_users(
    silver_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's four features and `segment`, using k-means with unit-variance scaling."""
    features = {
        "log_txn_count": F.ln(F.count("*")),
        "mean_log_amount": F.avg(F.ln("amount_usd")),
        "online_share": F.count_if("is_online") / F.count("*"),
        "night_share": F.count_if(F.col("txn_hour") < 6) / F.count("*"),
    }
    users_df, stddevs = materialize_with_metrics(
        silver_df.groupBy("user_id").agg(
            *(feature.alias(name) for name, feature in features.items())
        ),
        **{name: F.stddev_pop(name) for name in features},
    )
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return users_df.withColumn("segment", F.lit(0))
    features_df = users_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    return (
        _fit_kmeans(features_df, num_segments, seed)
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps on avoidable empty clusters."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=50,
            tol=0.02,
            predictionCol="segment",
        ).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty >= features_df.select("features").distinct().count()
        ):
            break
    return model
