"""Forecast each category's daily payment count and revenue.

Categories share weekly seasonality and trend, so both are estimated from all payments together to
reduce noise. The total is then allocated by each category's historical share. All past days are
used, but old and very low-volume days are down-weighted, so that neither test payments nor a clock
reset look like steep growth. Days without any payments are treated as feed outages.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paystrata.functions.measures import revenue
from paystrata.operators.joins import null_safe_join
from paystrata.operators.reuse import materialize

_HALF_LIFE_DAYS = 120
# Below this fraction of the median volume, a day's weight scales with the square of its volume.
_MIN_VOLUME = 0.5
# Daily volume is clipped to within this factor of its weekday's median.
_MAX_TREND_CHANGE = 1.5
# Percentiles need integer frequencies, so weights are multiplied by this and rounded up.
_WEIGHT_SCALE = 1000


def forecast_categories(
    silver: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` from `start_date` using all earlier payments, alongside actuals.

    Silver is scanned once and aggregated by category and day. The revenue forecast is a median,
    which is robust to a few very large amounts.
    """
    is_past = F.col("txn_date") < start_date
    totals = materialize(
        silver.groupBy("merchant_category", "txn_date").agg(
            F.count("*").alias("actual_txns"), revenue().alias("actual_revenue_usd")
        )
    )
    volumes = (
        totals.filter(is_past)
        .groupBy("txn_date")
        .agg(F.sum("actual_txns").alias("volume"))
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    future_dates = silver.sparkSession.range(0, 1, 1, 1).select(
        F.explode(horizon), F.lit(None)
    )
    volume_forecast = materialize(
        _with_expected_volume(_with_weight(volumes.union(future_dates)))
    )

    category_window = Window.partitionBy("merchant_category")
    expected = F.col("expected")
    category_share = _weighted_mean(
        F.col("actual_txns") / F.col("volume"), category_window
    )
    revenue_rate = _weighted_median(
        F.when(is_past, F.try_divide("actual_revenue_usd", expected)), category_window
    )
    categories = totals.filter(is_past).select("merchant_category").distinct()
    calendar = categories.withColumn(
        "days", volume_forecast.agg(F.collect_list("txn_date")).scalar()
    )
    date_spine = calendar.select(
        "merchant_category", F.explode("days").alias("txn_date")
    )
    return (
        null_safe_join(date_spine, totals, ["merchant_category", "txn_date"], "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("actual_txns", "actual_revenue_usd")}
        )
        .join(volume_forecast, "txn_date")
        .withColumns({"part": category_share, "takings": revenue_rate})
        .filter(~is_past)
        .select(
            *totals.columns,
            (expected * F.col("part")).alias("forecast_txns"),
            (expected * F.zeroifnull("takings")).alias("forecast_revenue_usd"),
        )
    )


def _with_weight(daily_volumes: DataFrame) -> DataFrame:
    """Add each day's `weight` from its recency and `volume`. Future days (null volume) get 0."""
    global_window = Window.partitionBy()
    volume = F.col("volume")
    latest_date = F.max(F.when(volume.isNotNull(), F.col("txn_date"))).over(
        global_window
    )
    recency_weight = F.pow(0.5, F.datediff(latest_date, "txn_date") / _HALF_LIFE_DAYS)
    volume_weight = (
        F.least(
            volume / (_MIN_VOLUME * _weighted_median(volume, global_window)), F.lit(1.0)
        )
        ** 2
    )
    weighted = daily_volumes.withColumn(
        "weight", F.when(volume.isNotNull(), recency_weight).otherwise(0.0)
    )
    return weighted.withColumn("weight", F.col("weight") * volume_weight)


def _with_expected_volume(daily_volumes: DataFrame) -> DataFrame:
    """Add `expected`: the weekday's mean `volume` times a trend factor.

    The trend is linear, and damped by the fraction of variance it explains (R-squared).
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("txn_date"))
    volume, clipped_volume, time, residual = map(
        F.col, ("volume", "tamed", "time", "swing")
    )
    median = _weighted_median(volume, weekday_window)
    clip_expr = F.greatest(
        F.least(volume, median * _MAX_TREND_CHANGE), median / _MAX_TREND_CHANGE
    )
    day_number = F.unix_date("txn_date")
    covariance = _weighted_mean(time * residual, global_window)
    slope = F.try_divide(covariance, _weighted_mean(time**2, global_window))
    r_squared = F.try_divide(
        slope * covariance, _weighted_mean(residual**2, global_window)
    )
    expected = F.col("usual") * (1 + F.zeroifnull(slope * r_squared * time))
    return (
        daily_volumes.withColumn("tamed", F.when(volume.isNotNull(), clip_expr))
        .withColumn(
            "usual",
            F.coalesce(
                _weighted_mean(clipped_volume, weekday_window),
                _weighted_mean(clipped_volume, global_window),
            ),
        )
        .withColumn("swing", clipped_volume / F.col("usual") - 1)
        .withColumn("time", day_number - _weighted_mean(day_number, global_window))
        .select(
            *daily_volumes.columns, F.greatest(expected, F.lit(0.0)).alias("expected")
        )
    )


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    weight = F.when(value.isNotNull(), F.col("weight"))
    return F.try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _weighted_median(value: Column, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5, F.ceil(F.col("weight") * _WEIGHT_SCALE)).over(
        window
    )
