"""Sessionize a stream of payments by cardholder.

Spark's session windows need a watermark to emit results, which drops late payments and delays open
sessions. Sessions are stored in a table instead, and each batch reads only those it could extend.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.measures import failure_count, revenue
from paystrata.functions.times import to_micros, time_bucket, utc_date
from paystrata.operators.joins import sized
from paystrata.operators.merge import collect_distinct_days, replace_rows
from paystrata.operators.reuse import cached
from paystrata.sources.warehouse import Table, Warehouse
from paystrata.streaming.batches import MicroBatch, start_job

SESSIONS = "user_sessions"
PARTITION_COLUMN = "filed_under"

# Sessions are partitioned by start date, so a bounded lookback finds a payment's session. The few
# that last longer than the lookback, such as a pooled account's, share a sentinel partition.
_LOOKBACK = timedelta(hours=12)
_LONG_SESSION_PARTITION = date(9999, 12, 31)

_SESSION_SCHEMA = {
    "user_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "txn_count": "bigint",
    "failed_count": "bigint",
    "completed_usd": "decimal(38,4)",
    PARTITION_COLUMN: "date",
}


def track_sessions(
    warehouse: Warehouse,
    silver: DataFrame,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain each user's sessions, grouping consecutive payments at most `gap` apart."""
    sessions_table = warehouse.table(SESSIONS).create(_SESSION_SCHEMA, PARTITION_COLUMN)

    def update_sessions(batch: MicroBatch) -> None:
        if not batch.is_new_to(sessions_table):
            return
        with (
            cached(
                _read_candidate_sessions(sessions_table, batch.rows, gap)
            ) as existing_df,
            cached(merge_sessions(existing_df, batch.rows, gap)) as merged_df,
        ):
            stale_keys = existing_df.subtract(merged_df).select(
                "user_id", "session_start", PARTITION_COLUMN
            )
            replace_rows(
                sessions_table, stale_keys, merged_df.subtract(existing_df), batch.tags
            )

    return start_job(warehouse, SESSIONS, silver, update_sessions, every)


def merge_sessions(
    sessions: DataFrame, payments: DataFrame, gap: timedelta
) -> DataFrame:
    """Apply new payments to `sessions`, creating, extending or merging sessions as needed.

    Payments in the same time bucket of width `gap` always share a session, so they are
    pre-aggregated. Even a very active user then has at most one new and one existing row per bucket.
    """
    partial_sessions = payments.groupBy(
        "user_id", time_bucket("txn_timestamp", gap).alias("slice")
    ).agg(
        F.min("txn_timestamp").alias("session_start"),
        F.max("txn_timestamp").alias("session_end"),
        F.count("*").alias("txn_count"),
        failure_count().alias("failed_count"),
        revenue().alias("completed_usd"),
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        sessions.drop(PARTITION_COLUMN)
        .unionByName(partial_sessions.drop("slice"))
        .withColumn("opens", idle_micros > to_micros(gap))
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("txn_count", "failed_count", "completed_usd")
            ),
        )
        .withColumn(PARTITION_COLUMN, _session_partition_day())
        .select(*_SESSION_SCHEMA)
    )


def _session_partition_day() -> Column:
    duration_micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    return F.when(
        duration_micros > to_micros(_LOOKBACK), _LONG_SESSION_PARTITION
    ).otherwise(utc_date("session_start"))


def _read_candidate_sessions(
    sessions_table: Table, payments: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the sessions that `payments` could extend, filtered by user and nearby partitions."""
    txn_micros = F.unix_micros("txn_timestamp")
    offsets = (-gap - _LOOKBACK, gap)
    first_day, last_day = (
        utc_date(F.timestamp_micros(txn_micros + to_micros(offset)))
        for offset in offsets
    )
    candidates = sessions_table.read(
        {
            *collect_distinct_days(payments, first_day, last_day),
            str(_LONG_SESSION_PARTITION),
        }
    )
    return candidates.join(sized(payments.select("user_id")), "user_id", "left_semi")
