"""Process payment status notices: change events that may arrive late, duplicated or out of order."""

from collections.abc import Collection
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import cents, percent
from paystrata.functions.measures import (
    failure_count,
    is_pending,
    revenue,
    spend,
    sum_if,
)
from paystrata.functions.times import utc_date
from paystrata.operators.joins import lookup_side, salted_join
from paystrata.operators.merge import repartition_by_day, insert_missing, replace_rows
from paystrata.operators.ordered import build_validity_periods
from paystrata.operators.ranking import first_per_group
from paystrata.operators.reuse import cached, materialize
from paystrata.operators.series import fill_gaps
from paystrata.operators.sieve import bloom_filter_join
from paystrata.plans.cleaning import normalize_status
from paystrata.plans.tables import SILVER
from paystrata.schemas import STATUS_CHANGES, STATUSES
from paystrata.sources.warehouse import Tags, Warehouse, Commit

VOIDED = "voided"
NOTICE_STATUSES = (*STATUSES, VOIDED)

NOTICE_LOG = "notice_log"
VOIDED_PAYMENTS = "voided_payments"
REJECTED_NOTICES = "rejected_notices"

# Columns that track the last notice applied to a silver row.
_NOTICE_COLUMNS = {"changed_at": "timestamp", "change_id": "bigint"}


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Keep notices with a transaction id and a known status, and normalize `new_status`."""
    valid = notices.filter(F.col("transaction_id").isNotNull() & _has_known_status())
    return valid.withColumn("new_status", normalize_status("new_status"))


def winning_notices(notices: DataFrame) -> DataFrame:
    """Return the latest valid notice per payment, by `changed_at` and then `change_id`."""
    valid = filter_valid_notices(notices).select(
        "transaction_id", "new_status", *_NOTICE_COLUMNS
    )
    return first_per_group(valid, ["transaction_id"], [*map(F.desc, _NOTICE_COLUMNS)])


def deduplicate_notices(notices: DataFrame, order_by: Column) -> DataFrame:
    """Keep one status per payment and `changed_at`, taking the first notice by `order_by`."""
    keys = ["transaction_id", "changed_at"]
    return first_per_group(notices, keys, [order_by]).select(*keys, "new_status")


def with_final_status(silver: DataFrame, notices: DataFrame) -> DataFrame:
    """Add `final_status` from the latest valid notice, falling back to the stored status."""
    latest = winning_notices(notices).select("transaction_id", "new_status")
    joined = silver.join(latest, "transaction_id", "left")
    return joined.withColumn("final_status", F.coalesce("new_status", "status")).drop(
        "new_status"
    )


def apply_notices(
    warehouse: Warehouse, notices: DataFrame, tags: Tags | None = None
) -> Commit:
    """Update statuses in the silver table, delete voided payments, and record rejected notices.

    Applying feeds is idempotent and order-independent: a row is updated only by a notice newer
    than the last one applied, and voided rows are kept in `voided_payments` so that a later notice
    can restore them. All valid notices are stored in `notice_log`, to handle payments that arrive
    or are redelivered after their notices.
    """
    silver = warehouse.table(SILVER)
    silver.add_columns(_NOTICE_COLUMNS)
    columns = silver.current.columns
    voided_table = warehouse.table(VOIDED_PAYMENTS).create(columns)
    valid = filter_valid_notices(notices).select(*STATUS_CHANGES).distinct()
    insert_missing(
        warehouse.table(NOTICE_LOG).create(STATUS_CHANGES), valid, ["change_id"]
    )
    version = F.struct(*_NOTICE_COLUMNS)
    latest = winning_notices(notices).select(
        "transaction_id", "new_status", version.alias("notice")
    )
    order_by = [F.desc("in_silver"), version.desc()]
    matched = bloom_filter_join(
        read_stored_payments(warehouse), materialize(latest), "transaction_id"
    )
    target_rows = first_per_group(matched, ["transaction_id"], order_by)

    with cached(target_rows):
        invalid = _find_invalid_notices(notices, target_rows)
        rejected_table = warehouse.table(REJECTED_NOTICES).create(dict(invalid.dtypes))
        insert_missing(rejected_table, invalid, ["change_id"])
        updates = (
            target_rows.filter(
                F.col("change_id").isNull() | (F.col("notice") > version)
            )
            .withColumn("status", F.col("new_status"))
            .withColumns({name: F.col("notice")[name] for name in _NOTICE_COLUMNS})
            .select(*columns)
        )
        is_voided = F.col("status") == VOIDED
        insert_missing(voided_table, updates.filter(is_voided), ["change_id"])
        delete_keys = updates.select("transaction_id", "txn_date")
        return replace_rows(silver, delete_keys, updates.filter(~is_voided), tags)


def reapply_notices(warehouse: Warehouse, tags: Tags | None = None) -> Commit:
    """Replay all logged notices after a full rebuild of the silver table."""
    warehouse.table(VOIDED_PAYMENTS).drop()
    return apply_notices(warehouse, warehouse.table(NOTICE_LOG).read(), tags)


def read_stored_payments(
    warehouse: Warehouse, days: Collection[str] | None = None
) -> DataFrame:
    """Union silver (optionally only `days`) with all voided payments, adding an `in_silver` flag."""
    silver_rows = (
        warehouse.table(SILVER).read(days).withColumn("in_silver", F.lit(True))
    )
    voided_table = warehouse.table(VOIDED_PAYMENTS)
    if not voided_table.exists:
        return silver_rows
    return silver_rows.unionByName(
        voided_table.read().withColumn("in_silver", F.lit(False)), True
    )


def replace_payments(
    warehouse: Warehouse,
    deletes: DataFrame,
    inserts: DataFrame,
    tags: Tags | None = None,
) -> Commit:
    """Delete the given `read_stored_payments` rows and insert clean payments, applying logged notices.

    A notice always overrides the ingested status, and voided payments are excluded from silver.
    """
    silver = warehouse.table(SILVER)
    notice_log = warehouse.table(NOTICE_LOG)
    delete_keys = deletes.filter("in_silver").select("transaction_id", "txn_date")

    def write_silver(payments: DataFrame) -> Commit:
        partitioned = repartition_by_day(payments, "txn_date")
        return replace_rows(silver, delete_keys, partitioned, tags, arranged=True)

    if not notice_log.exists:
        return write_silver(inserts)
    silver.add_columns(_NOTICE_COLUMNS)
    voided_table = warehouse.table(VOIDED_PAYMENTS).create(silver.current.columns)
    ids = inserts.select("transaction_id")
    matched_notices = bloom_filter_join(
        notice_log.read(), ids, "transaction_id", "semi"
    )
    updated = (
        inserts.join(
            lookup_side(winning_notices(matched_notices)), "transaction_id", "left"
        )
        .withColumn("status", F.coalesce("new_status", "status"))
        .drop("new_status")
    )
    is_voided = F.col("status") == VOIDED
    voided_delete_keys = deletes.filter("NOT in_silver").select(
        "transaction_id", "_ingest_timestamp"
    )
    replace_rows(voided_table, voided_delete_keys, updated.filter(is_voided))
    return write_silver(updated.filter(~is_voided))


def status_periods(silver: DataFrame, notices: DataFrame) -> DataFrame:
    """Build each payment's status history (SCD Type 2), starting at its transaction timestamp.

    Among notices with the same timestamp, the highest `change_id` takes precedence. Most payments
    never get a notice, so their single period is built without window functions.
    """
    key = "transaction_id"
    payments = silver.select(key, "txn_timestamp", "status")
    deduplicated = deduplicate_notices(
        filter_valid_notices(notices), F.desc("change_id")
    )
    joined = salted_join(deduplicated, payments, key, spread_by="changed_at")
    changes = materialize(joined.filter(F.col("changed_at") > F.col("txn_timestamp")))
    changed = changes.select(*payments.columns).distinct()
    events = changes.selectExpr(key, "changed_at", "new_status AS status").union(
        changed
    )
    unchanged = payments.join(changed, key, "left_anti").selectExpr(
        key, "1 AS version", "status", "txn_timestamp AS valid_from"
    )
    periods = build_validity_periods(events, [key], "changed_at", "status")
    return periods.unionByName(unchanged, allowMissingColumns=True)


def pending_balance(silver: DataFrame, periods: DataFrame) -> DataFrame:
    """Count pending periods opened and closed per calendar day, with the end-of-day balance.

    `periods` is the output of `status_periods`. Each period is added on its start date and
    subtracted on its end date, so the cost doesn't grow with how long payments stay pending.
    """
    bounds = F.array(utc_date("valid_from"), utc_date("valid_to"))
    is_start = F.col("bound") == 0
    running_window = Window.orderBy("day")
    daily_changes = (
        periods.filter(is_pending())
        .join(silver.select("transaction_id", "amount_usd"), "transaction_id")
        .select("amount_usd", F.posexplode(bounds).alias("bound", "day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(is_start).alias("opened"),
            F.count_if(~is_start).alias("closed"),
            (sum_if(is_start, "amount_usd") - sum_if(~is_start, "amount_usd")).alias(
                "change_usd"
            ),
        )
    )
    return fill_gaps(daily_changes, "day").select(
        "day",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed"))
        .over(running_window)
        .alias("pending_count"),
        cents(F.sum("change_usd").over(running_window)).alias("pending_usd"),
    )


def restate_kpis(silver: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute daily volume, revenue and failure rate before and after applying the notices."""
    final_status = F.col("final_status")
    non_voided_count = F.count_if(final_status != VOIDED)
    new_revenue = cents(sum_if(final_status == "completed", "amount_usd"))
    return (
        with_final_status(silver, notices)
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("old_transactions"),
            non_voided_count.alias("new_transactions"),
            cents(revenue()).alias("old_revenue_usd"),
            new_revenue.alias("new_revenue_usd"),
            (new_revenue - cents(revenue())).alias("revenue_change_usd"),
            percent(failure_count(), F.count("*"), 2).alias("old_failed_pct"),
            percent(F.count_if(final_status == "failed"), non_voided_count, 2).alias(
                "new_failed_pct"
            ),
        )
    )


def pending_by_age(
    silver: DataFrame, notices: DataFrame, as_of_date: date
) -> DataFrame:
    """Total pending payments by merchant and age band, as known at 00:00 UTC on `as_of_date`."""
    cutoff = F.lit(datetime.combine(as_of_date, time(), timezone.utc))
    known_notices = notices.filter(
        (F.col("changed_at") < cutoff) & (F.col("received_at") < cutoff)
    )
    age = F.datediff(F.lit(as_of_date), "txn_date")
    band = (
        F.when(age <= 3, "1-3")
        .when(age <= 7, "4-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        with_final_status(silver.filter(F.col("txn_timestamp") < cutoff), known_notices)
        .filter(F.col("final_status") == "pending")
        .groupBy("merchant_name", band.alias("age_band"))
        .agg(
            F.count("*").alias("pending_count"),
            cents(spend()).alias("pending_usd"),
            F.min("txn_timestamp").alias("oldest_txn_timestamp"),
        )
    )


def _has_known_status() -> Column:
    return F.col("new_status").isNotNull() & normalize_status("new_status").isin(
        *NOTICE_STATUSES
    )


def _find_invalid_notices(notices: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Return notices with an unknown status or an unmatched id, with the reason in `problem`."""
    unknown_status = notices.filter(~_has_known_status())
    unmatched = notices.filter(_has_known_status()).join(
        target_rows, "transaction_id", "left_anti"
    )
    return (
        unknown_status.withColumn("problem", F.lit("unknown_status"))
        .unionByName(unmatched.withColumn("problem", F.lit("unknown_payment")))
        .distinct()
    )
