"""Window operations over groups that are too large for one task.

A standard window shuffles each group to a single task. These operators split each group into ordered
slices, process the slices in parallel, and exchange only boundary state between them.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.times import floor_divide, to_micros, time_bucket
from paystrata.operators.joins import null_safe_join, lookup_side
from paystrata.operators.ranking import Order
from paystrata.operators.reuse import materialize
from paystrata.operators.skew import ROWS_PER_PART, find_hot_keys

SLICE_COLUMN = "_slice"
IS_OVERLAP_COLUMN = "_is_guest"

# Short slices distribute hot groups better; long ones replicate fewer rows. This replicates about 20%.
_SLICE_TO_OVERLAP_RATIO = 5


def with_overlapping_slices(
    df: DataFrame, timestamp_column: str, overlap: timedelta
) -> DataFrame:
    """Assign each row a time slice in `SLICE_COLUMN`, for windows with a bounded time range.

    If a row's timestamp plus `overlap` (which may be negative) falls in another slice, it is copied there
    with `IS_OVERLAP_COLUMN` true. Partition the window by group and `SLICE_COLUMN`, then drop the copies.
    """
    slice_length = max(abs(overlap) * _SLICE_TO_OVERLAP_RATIO, timedelta(seconds=1))
    primary_slice = time_bucket(timestamp_column, slice_length)
    overlap_slice = floor_divide(
        F.unix_micros(timestamp_column) + to_micros(overlap), to_micros(slice_length)
    )
    slices = F.when(primary_slice == overlap_slice, F.array(primary_slice)).otherwise(
        F.array(primary_slice, overlap_slice)
    )
    return df.withColumn(SLICE_COLUMN, F.explode(slices)).withColumn(
        IS_OVERLAP_COLUMN, F.col(SLICE_COLUMN) != primary_slice
    )


def with_running_totals(
    df: DataFrame, order_by: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add running totals over the whole DataFrame, sorted by `order_by`, which must have no ties.

    Each name in `values` adds a `running_<name>` column, which includes the current row, and a
    `total_<name>` column. Summing a literal 1 produces row numbers.
    """
    # Range boundaries are sampled, so materialize to give both downstream reads the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_totals_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    slice_order_window = Window.orderBy(SLICE_COLUMN)
    preceding_window = slice_order_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = slice_totals_df.select(
        SLICE_COLUMN,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in values
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in values),
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        sliced_df.join(lookup_side(offsets_df), SLICE_COLUMN)
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add a `previous` struct holding the `order_by` columns of the preceding row in the group.

    The ordering must have no ties. Regular groups use a lag window. Hot groups are numbered across
    many tasks and self-joined on the previous row number.
    """
    sort_key = F.struct(*order_by)
    group_hash = F.xxhash64(*keys)
    prev_sort_key = F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_keys = find_hot_keys(df, group_hash, rows_per_part)
    regular_df = df.filter(~group_hash.isin(list(hot_keys))).withColumn(
        "previous", prev_sort_key
    )
    if not hot_keys:
        return regular_df
    numbered_df = with_running_totals(
        df.filter(group_hash.isin(*hot_keys)), [*keys, *order_by], {"rows": F.lit(1)}
    )
    next_row_number = (F.col("running_rows") + 1).alias("running_rows")
    previous_df = numbered_df.select(*keys, next_row_number, sort_key.alias("previous"))
    joined_df = null_safe_join(
        numbered_df, previous_df, [*keys, "running_rows"], "left"
    )
    return regular_df.union(joined_df.select(*regular_df.columns))


def build_validity_periods(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_column: str,
    value_column: str,
    slice_length: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Build SCD Type 2 validity periods from events that are unique per key and timestamp.

    Returns the keys, a 1-based `version`, the value, `valid_from` and `valid_to` (null for the latest
    period). Events that repeat the current value don't start a new period. Keys must not be null.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(timestamp_column)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(value_column)
    runs_df = (
        events_df.withColumn(SLICE_COLUMN, time_bucket(timestamp_column, slice_length))
        .withColumn("repeats", state.eqNullSafe(F.lag(state).over(slice_window)))
        .filter(~F.col("repeats"))
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "next_start": F.lead(timestamp_column).over(slice_window),
                "slice_runs": F.count("*").over(full_slice_window),
                "closing_state": F.last(state).over(full_slice_window),
            }
        )
    )

    # A slice's first run may be a continuation of the previous slice's last period.
    forward_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    backward_window = Window.partitionBy(*keys).orderBy(F.desc(SLICE_COLUMN))
    preceding_frame = (Window.unboundedPreceding, -1)
    continuation_offset = F.col("continues").cast("int")
    first_start = F.when(F.col("continues"), F.col("next_start")).otherwise(
        F.col(timestamp_column)
    )
    boundaries_df = (
        runs_df.filter(F.col("place") == 1)
        .withColumn(
            "continues", state.eqNullSafe(F.lag("closing_state").over(forward_window))
        )
        .select(
            *keys,
            SLICE_COLUMN,
            "continues",
            F.sum(F.col("slice_runs") - continuation_offset)
            .over(forward_window.rowsBetween(*preceding_frame))
            .alias("earlier_periods"),
            F.min(first_start)
            .over(backward_window.rowsBetween(*preceding_frame))
            .alias("later_start"),
        )
    )
    version = F.zeroifnull("earlier_periods") + F.col("place") - continuation_offset
    return (
        runs_df.join(boundaries_df, [*keys, SLICE_COLUMN])
        .filter(F.col("place") > continuation_offset)
        .select(
            *keys,
            version.cast("int").alias("version"),
            value_column,
            F.col(timestamp_column).alias("valid_from"),
            F.coalesce("next_start", "later_start").alias("valid_to"),
        )
    )
