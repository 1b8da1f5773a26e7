"""Salt skewed join keys based on their share of the rows, so the limit scales with corpus size."""

from pyspark.sql import DataFrame

from paystrata.operators.joins import salted_join

_MIN_ROWS_PER_SPLIT = 500


def max_rows_per_key(df: DataFrame) -> int:
    """Return a task's row limit per key: half the mean partition size, subject to a minimum."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(df.count() // (2 * num_partitions), _MIN_ROWS_PER_SPLIT)


def balanced_join(skewed: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    """Inner join on `join_key`, salting by `node` any key above `max_rows_per_key` in `skewed`."""
    return salted_join(skewed, other, join_key, "node", max_rows_per_key(skewed))
