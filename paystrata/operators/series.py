"""Operators for time series, which stay small because they have one row per day or other period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals_df: DataFrame, period_column: str, last_period: Column | None = None
) -> DataFrame:
    """Zero-fill the dates or integers missing from `period_column`, optionally through `last_period`."""
    period = F.col(period_column)
    series_end = period if last_period is None else F.greatest(period, last_period)
    fill_end = F.coalesce(F.lead(period).over(Window.orderBy(period)) - 1, series_end)
    metric_columns = [name for name in totals_df.columns if name != period_column]
    return (
        totals_df.withColumn("_until", fill_end)
        .withColumn("_step", F.explode(F.sequence(period, "_until")))
        .select(
            F.col("_step").alias(period_column),
            *(
                F.when(F.col("_step") == period, F.col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )
