"""Detect missing loads and volume anomalies, which row-level rules cannot catch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.times import to_micros, time_bucket
from paystrata.operators.series import fill_gaps


def load_volumes(
    bronze: DataFrame,
    loads_per_day: int = 4,
    baseline_loads: int = 7,
    anomaly_factor: float = 2,
    until: Column | None = None,
) -> DataFrame:
    """Count rows and files per load window, and classify each window's volume in `verdict`.

    Windows run from the first load to the last, or on to `until`, e.g. `current_timestamp()`.
    Volume varies by time of day, so the baseline `usual_rows` is the median of the last
    `baseline_loads` non-empty loads in the same time slot on earlier days. Outages therefore do not
    affect it. A window is low or high if it differs from the baseline by a factor of more than
    `anomaly_factor`.
    """
    interval = timedelta(days=1) / loads_per_day
    window_counts = bronze.groupBy(
        time_bucket("_ingest_timestamp", interval).alias("window")
    ).agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("_source_file").alias("files"),
    )
    slot_window = Window.partitionBy(F.pmod("window", loads_per_day)).orderBy("window")
    rolling_median = F.percentile("loaded_rows", 0.5).over(
        slot_window.rowsBetween(1 - baseline_loads, 0)
    )
    preceding_frame = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    last_median = F.last(F.nullif("median", F.lit(0)), ignorenulls=True).over(
        preceding_frame
    )
    loaded_rows = F.col("loaded_rows")
    baseline_rows = F.col("usual_rows")
    status = (
        F.when(loaded_rows == 0, "missing")
        .when(baseline_rows.isNull(), "no_baseline")
        .when(loaded_rows * anomaly_factor < baseline_rows, "low")
        .when(loaded_rows > baseline_rows * anomaly_factor, "high")
        .otherwise("usual")
    )
    window_start = F.timestamp_micros(F.col("window") * to_micros(interval))
    last_window = None if until is None else time_bucket(until, interval)
    return (
        fill_gaps(
            window_counts.withColumn("median", rolling_median), "window", last_window
        )
        .withColumn("usual_rows", last_median)
        .select(
            window_start.alias("window_start"),
            loaded_rows,
            "files",
            baseline_rows,
            status.alias("verdict"),
        )
    )
