"""Detect and mitigate data skew."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 25_000

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
# Approximate number of rows sampled per partition of a key to estimate its size.
_SAMPLES_PER_PART = 100


def find_hot_keys(
    df: DataFrame, key: Column, rows_per_part: int = ROWS_PER_PART
) -> dict[Any, int]:
    """Map each non-null key with more than `rows_per_part` rows to the number of partitions it needs.

    The result is estimated from a sample. Callers use it only to choose between two exact strategies.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_PART / rows_per_part)
    key_sizes_df = (
        df.select(key.alias("key"))
        .sample(sample_fraction, seed=0)
        .dropna()
        .groupBy("key")
        .agg(F.ceil(F.count("*") / sample_fraction / rows_per_part).alias("parts"))
    )
    return dict(
        key_sizes_df.filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"))
        .take(_MAX_HOT_KEYS)
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, for small inputs with a high per-row cost Spark can't estimate."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
