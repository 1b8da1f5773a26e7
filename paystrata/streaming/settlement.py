"""Match pending payments to their settlement notices, regardless of arrival order.

A stream-stream join can only time out a payment once the watermark passes it, and would then miss
a late notice. Both sides are therefore persisted, and outcomes are updated as notices arrive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.functions.measures import is_pending
from paystrata.functions.times import to_micros, utc_date
from paystrata.operators.joins import salted_join, sized
from paystrata.operators.merge import collect_distinct_days, replace_rows
from paystrata.operators.ranking import first_per_group
from paystrata.operators.reuse import cached
from paystrata.plans.statuses import deduplicate_notices, filter_valid_notices
from paystrata.sources.warehouse import Table, Warehouse
from paystrata.streaming.batches import MicroBatch, start_job

SETTLEMENTS = "settlements"
SETTLEMENT_STATUS_CHANGES = "settling_notices"

_PAYMENT_COLUMNS = ("transaction_id", "txn_timestamp", "txn_date", "amount_usd")
_STATUS_CHANGE_COLUMNS = (
    "transaction_id",
    "change_id",
    "changed_at",
    "changed_date",
    "new_status",
)


def match_settlements(
    payments: DataFrame, notices: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add the `outcome` and time of each payment's first notice within `timeout`, if any."""
    delay_micros = F.unix_micros("changed_at") - F.unix_micros("txn_timestamp")
    join_key = "transaction_id"
    unique_notices = deduplicate_notices(notices, F.asc("change_id"))
    joined = salted_join(
        unique_notices,
        payments.select(join_key, "txn_timestamp"),
        join_key,
        spread_by="changed_at",
    )
    within_timeout = joined.filter(delay_micros.between(0, to_micros(timeout))).select(
        *unique_notices.columns
    )
    return payments.join(
        first_per_group(within_timeout, [join_key], ["changed_at"]), join_key, "left"
    ).select(
        *payments.columns,
        F.coalesce("new_status", F.lit("timed_out")).alias("outcome"),
        F.col("changed_at").alias("settled_at"),
    )


def track_settlements(
    warehouse: Warehouse,
    silver: DataFrame,
    notices: DataFrame,
    every: str | None = None,
    timeout: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Maintain each pending payment's outcome, which is `timed_out` until a notice settles it.

    A micro-batch upserts only the payments it contains or has notices for, and reads only the date
    partitions within `timeout` of its own rows.
    """
    pending = silver.filter(is_pending()).select(*_PAYMENT_COLUMNS)
    valid_notices = filter_valid_notices(notices).withColumn(
        "changed_date", utc_date("changed_at")
    )
    settlement_notices = valid_notices.filter(F.col("new_status") != "pending").select(
        *_STATUS_CHANGE_COLUMNS
    )
    notice_log = warehouse.table(SETTLEMENT_STATUS_CHANGES).create(
        dict(settlement_notices.dtypes), "changed_date"
    )
    settlements = warehouse.table(SETTLEMENTS).create(
        {**dict(pending.dtypes), "outcome": "string", "settled_at": "timestamp"},
        "txn_date",
    )
    timeout_days = -(-timeout // timedelta(days=1))
    txn_date = F.col("txn_date")
    changed_date = F.col("changed_date")

    def upsert_settlements(batch: MicroBatch) -> None:
        if not batch.is_new_to(settlements):
            return
        new_notices = batch.rows.filter(changed_date.isNotNull()).select(
            *_STATUS_CHANGE_COLUMNS
        )
        new_payments = batch.rows.filter(changed_date.isNull()).select(
            *_PAYMENT_COLUMNS
        )
        if batch.is_new_to(notice_log):
            notice_log.append(new_notices, batch.tags)
        with cached(
            _read_matching_transactions(
                settlements, new_notices, changed_date - timeout_days, changed_date
            )
        ) as existing:
            payments = existing.select(*_PAYMENT_COLUMNS).union(new_payments)
            matching_notices = _read_matching_transactions(
                notice_log, payments, txn_date, txn_date + timeout_days
            )
            keys_to_replace = existing.select("transaction_id", "txn_date")
            replace_rows(
                settlements,
                keys_to_replace,
                match_settlements(payments, matching_notices, timeout),
                batch.tags,
            )

    combined_stream = pending.unionByName(settlement_notices, allowMissingColumns=True)
    return start_job(warehouse, SETTLEMENTS, combined_stream, upsert_settlements, every)


def _read_matching_transactions(
    table: Table, df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Read rows whose transaction ID is in `df`, scanning only partitions in its date ranges."""
    candidates = table.read(collect_distinct_days(df, start_date, end_date))
    return candidates.join(
        sized(df.select("transaction_id")), "transaction_id", "left_semi"
    )
