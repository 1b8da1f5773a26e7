"""Exact medians and other order statistics, without sorting or collecting a group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.operators.joins import null_safe_join, lookup_side

Position = Callable[[Column], Column]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, Position],
    band_bits: int = 15,
) -> DataFrame:
    """Return the values at the given ascending positions among each group's non-null integers.

    `positions` maps each output column name to a function from group size to 1-based position.
    The first pass builds a histogram with bands of width `2 ** band_bits` to find the band containing
    each position. The second pass counts rows per distinct value in those bands only. Both passes
    aggregate before the shuffle, so skewed groups or values add no extra cost.
    """
    values_df = (
        df.select(*keys, value.cast("bigint").alias("value"))
        .filter(F.col("value").isNotNull())
        .withColumn("band", F.shiftright("value", band_bits))
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(group_window)
    preceding_count = F.sum("count").over(group_window.orderBy("band")) - F.col("count")
    # From here on, positions are relative to the start of the band.
    target_bands_df = (
        values_df.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                name: position_fn(group_size) - preceding_count
                for name, position_fn in positions.items()
            }
        )
        .filter(
            F.exists(
                F.array(*positions),
                lambda position: position.between(1, F.col("count")),
            )
        )
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    aggregates = [
        F.min(F.when(F.col(name).between(1, F.col("reached")), F.col("value"))).alias(
            name
        )
        for name in positions
    ]
    return (
        null_safe_join(values_df, lookup_side(target_bands_df), [*keys, "band"])
        .groupBy(*keys, "band", *positions, "value")
        .count()
        .withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(*aggregates)
    )
