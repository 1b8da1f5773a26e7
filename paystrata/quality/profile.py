"""Profile the raw column values in the bronze table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.measures import sum_if
from paystrata.functions.parsing import TIMESTAMP_PATTERN, matches_fully
from paystrata.schemas import SENDER_FIELDS

PREVIEW_COLUMNS = (
    "transaction_id",
    "user_id",
    "merchant_name",
    "amount",
    "currency",
    "timestamp",
    "status",
)

# Regex patterns for fields with a known format: UUID, decimal number and timestamp.
EXPECTED_PATTERNS = {
    "transaction_id": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "amount": r"-?\d+(?:\.\d+)?",
    "timestamp": TIMESTAMP_PATTERN,
}

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def preview(bronze: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the main columns of `num_rows` arbitrary rows. Spark stops scanning at the limit."""
    return bronze.select(*PREVIEW_COLUMNS).limit(num_rows)


def profile_fields(
    bronze: DataFrame,
    fields: Sequence[str] = SENDER_FIELDS,
    patterns: Mapping[str, str] = EXPECTED_PATTERNS,
) -> DataFrame:
    """Compute null, padded, distinct and well-formed counts and max length per string field.

    Value counts are computed in a single scan, so each distinct value is checked only once.
    """
    field, value = F.col("field_name"), F.col("value")
    counts = (
        bronze.unpivot([], list(fields), "field_name", "value")
        .groupBy(field, value)
        .count()
    )
    # Add a zero-count row per field so that every field appears even when the table is empty.
    zero_counts = bronze.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))), F.lit(None), F.lit(0)
    )
    is_well_formed = F.coalesce(
        *(
            F.when(field == name, matches_fully(value, regex))
            for name, regex in patterns.items()
        ),
        F.lit(False),
    )
    return (
        counts.union(zero_counts)
        .groupBy(field)
        .agg(
            F.sum("count").alias("total_rows"),
            sum_if(value.isNull(), "count").alias("null_rows"),
            sum_if(value.startswith(" ") | value.endswith(" "), "count").alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.when(field.isin(*patterns), sum_if(is_well_formed, "count")).alias(
                "well_formed_rows"
            ),
        )
    )


def frequent_values(
    bronze: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return approximate counts of repeated values whose frequency in a field exceeds `min_share`.

    Each task builds a fixed-size frequent-items sketch per field, which avoids shuffling raw
    values. Estimates never undercount, and overcount by less than `min_share / 2` of all rows.
    """
    max_items = int(6 / min_share)
    sketches = bronze.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS))
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate(`{name}`, {max_items})").alias(name)
            for name in fields
        ),
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items})")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share) + 1})")
    return (
        sketches.unpivot("rows", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "rows", "field_name", F.inline(top_k).alias("field_value", "approx_rows")
        )
        .filter(F.col("field_value").isNotNull())
        .filter(F.col("approx_rows") > F.greatest(F.col("rows") * min_share, F.lit(1)))
        .drop("rows")
    )
