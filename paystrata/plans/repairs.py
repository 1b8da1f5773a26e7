"""Reprocess quarantined payments and release those that failed only on known format errors."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.merge import replace_rows
from paystrata.operators.ranking import first_per_group
from paystrata.operators.reuse import cached
from paystrata.operators.rules import PASSED_COLUMN, failure_reason
from paystrata.plans.cleaning import flag_rows
from paystrata.plans.policy import RAW_COLUMN, get_stored_policy
from paystrata.plans.silver import (
    DELIVERY_KEY,
    INGEST_DATE_COLUMN,
    upsert_newer_payments,
    split_payments,
)
from paystrata.plans.tables import QUARANTINE
from paystrata.sources.warehouse import Warehouse


def repair_formats(raw_df: DataFrame) -> DataFrame:
    """Normalise currency codes, dollar signs, decimal commas and ISO 8601 times in raw strings."""
    stripped_amount = F.regexp_replace("amount", r"\A\$", "")
    iso_timestamp_pattern = r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z"
    return raw_df.withColumns(
        {
            "currency": F.upper(F.trim("currency")),
            "amount": F.regexp_replace(stripped_amount, r"\A(\d+),(\d\d?)\z", "$1.$2"),
            "timestamp": F.regexp_replace("timestamp", iso_timestamp_pattern, "$1 $2"),
        }
    )


def replay_quarantine(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Repair and revalidate quarantined payments with a non-null ID, moving valid ones to silver.

    Returns each payment's outcome under the stored policy. Rows are written to silver before they
    are deleted from quarantine, so a failure between the writes loses no data and the next replay
    completes the move.
    """
    policy = get_stored_policy(warehouse)
    quarantine_table = warehouse.table(QUARANTINE)
    raw_df = (
        quarantine_table.read()
        .filter(F.col("transaction_id").isNotNull())
        .select(
            f"{RAW_COLUMN}.*", "_ingest_timestamp", "_source_file", INGEST_DATE_COLUMN
        )
    )
    with cached(flag_rows(repair_formats(raw_df), policy)) as revalidated_df:
        released_df = revalidated_df.filter(PASSED_COLUMN)
        latest_first = [F.desc("_ingest_timestamp"), F.desc("_source_file")]
        latest_df = first_per_group(released_df, ["transaction_id"], latest_first)
        valid_df, _ = split_payments(latest_df, policy, now)
        upsert_newer_payments(warehouse, valid_df)
        replace_rows(
            quarantine_table,
            released_df.select(*DELIVERY_KEY),
            quarantine_table.read(days=[]),
        )
    return revalidated_df.select(
        "transaction_id",
        "currency",
        "amount_usd",
        "txn_timestamp",
        F.col(PASSED_COLUMN).alias("released"),
        failure_reason(policy.rules).alias("remaining_reason"),
    )
