"""Join helpers for inputs of unknown size or with skewed join keys."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.reuse import materialize_with_metrics
from paystrata.operators.skew import ROWS_PER_PART, find_hot_keys

BROADCAST_BYTES = 128 * 1024 * 1024


def lookup_side(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize the smaller side of a join and choose the join strategy from its measured size.

    Otherwise, Spark starts shuffling the large side before it knows that an aggregate is small
    enough to broadcast.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=estimate_size_bytes(rows)
    )
    return with_join_hint(materialized_df, metrics["size"], limit)


def sized(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a join hint like `lookup_side`, for cached or stored rows that are cheap to read twice."""
    return with_join_hint(rows, rows.agg(estimate_size_bytes(rows)).first()[0], limit)


def with_join_hint(
    rows: DataFrame, size: int, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured `size` is at most `limit` bytes.

    Otherwise, hint a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return rows.hint("broadcast" if size <= limit else "merge")


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `rows`, erring high."""
    row_size = F.lit(32 + 16 * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_size += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_size += 4 * F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    return F.coalesce(F.sum(row_size), F.lit(0))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    skewed_df: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Perform an inner join, salting the hot keys of `skewed_df` to distribute them across tasks.

    Adaptive query execution won't split a hot key if the next step groups by the same key. The salt
    is a hash of the `spread_by` column, and matching rows in `other` are replicated for each salt.
    """
    return salted_join_with_hot_keys(
        skewed_df,
        other,
        key,
        spread_by,
        find_hot_keys(skewed_df, F.col(key), rows_per_part),
    )


def salted_join_with_hot_keys(
    skewed_df: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    hot: Mapping[Any, int],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left `salted_join`, where `hot` maps each hot key to its salt count."""
    if not hot:
        return skewed_df.join(other, key, how)
    num_salts_by_key = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    num_salts = F.when(F.col(key).isin(*hot), num_salts_by_key[F.col(key)]).otherwise(1)
    salted_df = skewed_df.withColumn("salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = other.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")
