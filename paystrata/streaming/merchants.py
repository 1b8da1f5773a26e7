"""Maintain the merchant mart from a stream with exact metrics, including distinct user counts.

Structured Streaming doesn't support distinct counts, so the state store tracks the users seen in
each group and emits a marker row for each new one. Every aggregate is then a sum or a maximum, so
each batch can be merged into the unrounded partial aggregates stored in the mart's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.merge import collect_distinct_days
from paystrata.operators.reuse import cached
from paystrata.plans.gold import (
    MERCHANT_DAY_KEY,
    UPDATED_AT_COLUMN,
    merchant_metrics,
    merchant_aggregates,
    with_update_time,
)
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming.batches import IS_NEW, MicroBatch, flag_new_keys, start_job

LIVE_MERCHANT_MART = "live_merchant_daily"
PARTIAL_AGGREGATES = "_tallies"


def track_merchant_mart(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the mart rows for the groups that have payments in each batch."""
    payments = silver.select(*MERCHANT_DAY_KEY, "status", "is_online", "amount_usd")
    new_users = (
        flag_new_keys(silver, [*MERCHANT_DAY_KEY, "user_id"])
        .filter(IS_NEW)
        .drop(IS_NEW)
    )
    stream = payments.unionByName(new_users, allowMissingColumns=True)
    empty_partials = _compute_partial_aggregates(
        warehouse.spark.createDataFrame([], stream.schema)
    )
    mart = warehouse.table(LIVE_MERCHANT_MART).create(
        dict(_merge_partial_aggregates(empty_partials).dtypes), "txn_date"
    )

    def upsert_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(mart):
            batch.discard()
            return
        with cached(_compute_partial_aggregates(batch.rows)) as batch_partials:
            days = collect_distinct_days(
                batch_partials, F.col("txn_date"), F.col("txn_date")
            )
            stored_partials = mart.read(days).select(
                *MERCHANT_DAY_KEY, f"{PARTIAL_AGGREGATES}.*", UPDATED_AT_COLUMN
            )
            mart.replace_days(
                days,
                _merge_partial_aggregates(batch_partials.unionByName(stored_partials)),
                batch.tags,
            )

    return start_job(
        warehouse, LIVE_MERCHANT_MART, stream, upsert_batch, every, large_state=True
    )


def _compute_partial_aggregates(df: DataFrame) -> DataFrame:
    """Aggregate by merchant and day. Only payments have an amount; only markers have a user ID."""
    aggregates = merchant_aggregates(
        payments=F.count("amount_usd"), users=F.count("user_id")
    )
    return with_update_time(df.groupBy(*MERCHANT_DAY_KEY).agg(*aggregates))


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one mart row per group."""
    agg_columns = partials.drop(*MERCHANT_DAY_KEY, UPDATED_AT_COLUMN).columns
    sums = [F.sum(name).alias(name) for name in agg_columns if name != "largest"]
    maxima = [F.max(name).alias(name) for name in ("largest", UPDATED_AT_COLUMN)]
    return (
        partials.groupBy(*MERCHANT_DAY_KEY)
        .agg(*sums, *maxima)
        .select(
            *MERCHANT_DAY_KEY,
            *merchant_metrics(),
            UPDATED_AT_COLUMN,
            F.struct(*agg_columns).alias(PARTIAL_AGGREGATES),
        )
    )
