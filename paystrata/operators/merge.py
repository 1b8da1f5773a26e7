"""Apply row-level changes to a warehouse table in a single write.

The changes are read more than once, so callers should cache them if they are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import estimate_size_bytes
from paystrata.operators.sieve import null_safe_anti_join
from paystrata.sources.warehouse import Table, Tags, Commit

# Minimum rows per day and task to justify a separate output file.
_MIN_ROWS_PER_FILE = 4096


def repartition_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Repartition for a day-partitioned write, shuffling only days that would produce small files."""
    day = F.col(day_column)
    rows_per_file_df = (
        df.select(day, F.spark_partition_id().alias("_task"))
        .groupBy(day, "_task")
        .count()
    )
    dense_days_df = (
        rows_per_file_df.groupBy(day)
        .agg(F.avg("count").alias("rows"))
        .filter(F.col("rows") >= _MIN_ROWS_PER_FILE)
    )
    is_dense_day = day.isNotNull() & day.isin(
        [value for value, _ in dense_days_df.collect() if value is not None]
    )
    return df.filter(is_dense_day).union(
        df.filter(~is_dense_day).hint("rebalance", day_column)
    )


def replace_rows(
    table: Table,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    tags: Tags | None = None,
    *,
    arranged: bool = False,
) -> Commit:
    """Delete the rows that match `deletes_df` on all of its columns, and insert `inserts_df`.

    For a day-partitioned table, `deletes_df` must include the day column, and only its partitions
    are read and rewritten. Their remaining rows are copied without a shuffle, as is `inserts_df` if
    `arranged` marks it as already partitioned by day. Columns missing from `inserts_df` are null.
    """
    state = table.current
    partition_columns = [state.day_column] if state.day_column else []
    inserts_df = table.read(days=[]).unionByName(inserts_df, allowMissingColumns=True)
    if partition_columns and not arranged:
        inserts_df = inserts_df.hint("rebalance", *partition_columns)
    size_bytes, days = (
        _collect_size_and_days(deletes_df, state.day_column)
        if state.table_rows
        else (0, None)
    )
    if not size_bytes:
        return table.append(inserts_df, tags, arranged=True)
    merged_df = null_safe_anti_join(
        table.read(days), deletes_df, size_bytes, partition_columns
    ).union(inserts_df)
    if state.day_column:
        return table.replace_days(days, merged_df, tags, arranged=True)
    return table.overwrite(merged_df, tags={**state.tags, **(tags or {})})


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> Commit:
    """Insert rows, replacing existing rows with the same keys. The operation is idempotent."""
    return replace_rows(table, df.select(*keys), df)


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> Commit:
    """Append the rows whose keys are not already in the table."""
    missing_df = df.join(table.read().select(*keys), list(keys), "left_anti")
    return table.append(missing_df.hint("rebalance"))


def collect_distinct_days(
    df: DataFrame, start_date: Column, end_date: Column
) -> set[str]:
    """Collect the days in the rows' date ranges as ISO strings. The date span bounds the result size."""
    ranges_df = df.select(start_date.alias("first"), end_date.alias("last")).distinct()
    days_df = ranges_df.select(
        F.explode(F.sequence("first", "last").cast("array<string>"))
    )
    return {day for (day,) in days_df.collect()}


def _collect_size_and_days(
    df: DataFrame, day_column: str | None
) -> tuple[int, set[str] | None]:
    """Return the estimated size in bytes and, given a day column, the distinct days, in one pass."""
    if day_column is None:
        return df.agg(estimate_size_bytes(df)).first()[0], None
    size_by_day = dict(
        df.groupBy(F.col(day_column).cast("string"))
        .agg(estimate_size_bytes(df))
        .collect()
    )
    return sum(size_by_day.values()), set(size_by_day)
