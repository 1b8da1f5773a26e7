"""Top-N selection, globally or per group, and deduplication."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, top_n: int, rank_column: str) -> DataFrame:
    """Return the first `top_n` rows by `order_by`, numbered from 1 in `rank_column`.

    Each task emits only its local top rows, and the global window sees at most `top_n` rows.
    """
    top_df = df.orderBy(*order_by).limit(top_n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    top_n: int,
    rank_column: str,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return each group's first `top_n` rows by `order_by`, with their rank in `rank_column`.

    With `keep_ties`, tied rows share a rank and are all kept. The filter directly follows the window,
    so Spark also applies it before the shuffle: each task sends only its top rows of a hot group.
    """
    rank_expr = F.rank() if keep_ties else F.row_number()
    ranked_df = df.withColumn(
        rank_column, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= top_n)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's first row by `order_by`. Null keys are grouped like any other value."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    merge_null_keys: bool = False,
) -> DataFrame:
    """Keep the first row per key by `order_by`, which should tie only for identical rows.

    A null doesn't identify a record, so rows with a null in any key column are all kept, unless
    `merge_null_keys` is set to treat nulls as equal. Either way, the input is read once.
    """
    if merge_null_keys:
        return first_per_group(df, keys, order_by)
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    # Null-key rows are grouped only with identical rows from the same partition, so they all tie
    # at rank 1. For identical rows with a non-null key, an arbitrary ID breaks the tie.
    helper_columns = {
        "_alone": F.when(~has_key, F.struct(F.spark_partition_id(), *df.columns)),
        "_arrival": F.when(has_key, F.monotonically_increasing_id()),
    }
    group_keys = [*keys, "_alone"]
    tiebreak_order = [*order_by, "_arrival"]
    deduplicated_df = top_per_group(
        df.withColumns(helper_columns),
        group_keys,
        tiebreak_order,
        1,
        "_place",
        keep_ties=True,
    )
    return deduplicated_df.drop("_place", *helper_columns)
