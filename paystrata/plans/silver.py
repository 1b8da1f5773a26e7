"""Build silver and quarantine from bronze, and merge later deliveries into them.

The policy is stored in silver's tags. A full build may set a new one; incremental updates use the
stored one. Applied status notices remain in effect regardless of how a payment later enters silver.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata import schemas
from paystrata.functions.times import processing_time, utc_date
from paystrata.operators.joins import estimate_size_bytes
from paystrata.operators.merge import repartition_by_day, replace_rows, upsert
from paystrata.operators.reuse import cached
from paystrata.operators.rules import PASSED_COLUMN, split_valid_invalid
from paystrata.operators.sieve import bloom_filter_join, null_safe_anti_join
from paystrata.plans import statuses
from paystrata.plans.cleaning import (
    flag_payments_low_shuffle,
    flag_payments,
    flag_rows_with_raw_text,
)
from paystrata.plans.policy import (
    RAW_COLUMN,
    DEFAULT_POLICY,
    Policy,
    resolve_update_policy,
    get_stored_policy,
)
from paystrata.plans.tables import BRONZE, QUARANTINE, SILVER
from paystrata.sources.warehouse import Table, Tags, Warehouse, Commit

log = logging.getLogger(__name__)

# Quarantine is partitioned by ingest date because an invalid row's event time may be unparseable.
INGEST_DATE_COLUMN = "_ingest_date"
# Composite key for quarantined rows. Rows with a null ID from the same file share a key.
DELIVERY_KEY = (
    "transaction_id",
    "_ingest_timestamp",
    "_source_file",
    INGEST_DATE_COLUMN,
)

# Given rows with payment IDs, returns the silver and quarantine partitions that may contain them.
PartitionLocator = Callable[[DataFrame], Collection[str]]

_BRONZE_VERSION_TAG = "bronze_version"
_REJECTED_TEXT = "_rejected_text"


@dataclass(frozen=True)
class CleaningReport:
    """Valid and quarantined row counts for one build."""

    good_rows: int
    quarantined_rows: int

    @property
    def pass_rate(self) -> float | None:
        """Valid rows as a fraction of valid plus quarantined rows, or None if there are none."""
        total_rows = self.good_rows + self.quarantined_rows
        return self.good_rows / total_rows if total_rows else None


def split_payments(
    flagged_df: DataFrame, policy: Policy = DEFAULT_POLICY, now: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split flagged payments into valid rows for silver and invalid rows for quarantine."""
    valid_df, invalid_df = split_valid_invalid(
        flagged_df.withColumn("_silver_timestamp", processing_time(now)), policy.rules
    )
    return valid_df.select(_silver_columns()), _with_ingest_date(invalid_df)


def quarantine_schema(spark: SparkSession, policy: Policy) -> schemas.Columns:
    """Return the quarantine schema for a policy. Raises if any of its rules is invalid."""
    empty_df = spark.createDataFrame([], schemas.ddl(schemas.BRONZE))
    _, invalid_df = split_payments(flag_rows_with_raw_text(empty_df, policy), policy)
    return dict(invalid_df.dtypes)


def create_silver_tables(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> tuple[Table, Table]:
    """Return the silver and quarantine tables, creating empty ones if they don't exist."""
    quarantine_table = warehouse.table(QUARANTINE)
    if not quarantine_table.exists:
        quarantine_table.create(
            quarantine_schema(warehouse.spark, policy), INGEST_DATE_COLUMN
        )
    return (
        warehouse.table(SILVER).create(schemas.SILVER, "txn_date", policy.tags),
        quarantine_table,
    )


def write_silver(
    warehouse: Warehouse, payments: DataFrame, tags: Tags | None = None
) -> Commit:
    """Overwrite the silver table with cleaned payments, partitioned by transaction date."""
    schemas.require_columns(payments, schemas.SILVER)
    repartitioned_df = repartition_by_day(payments, "txn_date")
    return warehouse.table(SILVER).overwrite(
        repartitioned_df, "txn_date", tags, arranged=True
    )


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    policy: Policy | None = None,
    now: datetime | None = None,
    tags: Tags | None = None,
) -> CleaningReport:
    """Overwrite silver and quarantine with each payment's latest delivery, routed by the rules.

    A single write produces silver's data files and stages the raw text of invalid rows, which is
    then loaded into quarantine. Nothing is cached. Silver is committed last, so its `tags` imply
    that both tables are complete. If `policy` is omitted, the stored policy is used.
    """
    policy = policy or get_stored_policy(warehouse)
    silver_table = warehouse.table(SILVER)
    quarantine_table = warehouse.table(QUARANTINE)
    flagged_df = flag_payments(bronze, policy).withColumn(
        "_silver_timestamp", processing_time(now)
    )
    rejected_text = F.when(~F.col(PASSED_COLUMN), F.array(f"{RAW_COLUMN}.*")).alias(
        _REJECTED_TEXT
    )

    def write_quarantine(rejected_df: DataFrame) -> None:
        fields = (F.col(_REJECTED_TEXT)[i] for i in range(len(schemas.SENDER_FIELDS)))
        raw_df = rejected_df.select(*fields, "_ingest_timestamp", "_source_file").toDF(
            *schemas.BRONZE
        )
        _, invalid_df = split_payments(
            flag_rows_with_raw_text(raw_df, policy), policy, now
        )
        quarantine_table.overwrite(invalid_df, INGEST_DATE_COLUMN, tags)

    has_notices = warehouse.table(statuses.NOTICE_LOG).exists
    commit_tags = {**policy.tags, **({} if has_notices else tags or {})}
    output_df = flagged_df.select(*_silver_columns(), PASSED_COLUMN, rejected_text)
    silver_commit = silver_table.overwrite_sifted(
        output_df,
        PASSED_COLUMN,
        schemas.SILVER,
        "txn_date",
        write_quarantine,
        commit_tags,
    )
    if has_notices:
        statuses.reapply_notices(warehouse, tags)
    report = CleaningReport(
        silver_commit.table_rows, quarantine_table.current.table_rows
    )
    log.info("%s, pass rate %s", report, report.pass_rate)
    return report


def build_quarantine(
    warehouse: Warehouse,
    bronze: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    now: datetime | None = None,
) -> Commit:
    """Overwrite only the quarantine table, to preview what a policy rejects before adopting it."""
    _, invalid_df = split_payments(flag_payments(bronze, policy), policy, now)
    return warehouse.table(QUARANTINE).overwrite(invalid_df, INGEST_DATE_COLUMN)


def rebuild_silver(
    warehouse: Warehouse,
    policy: Policy | None = None,
    now: datetime | None = None,
    tags: Tags | None = None,
) -> CleaningReport:
    """Run `build_silver` on the bronze table and record the watermark for `catch_up_silver`."""
    tags = {**(tags or {}), **bronze_watermark_tags(warehouse)}
    return build_silver(warehouse, warehouse.table(BRONZE).read(), policy, now, tags)


def bronze_watermark_tags(warehouse: Warehouse) -> Tags:
    """Return the tags that mark silver as up to date with the current bronze version."""
    return {_BRONZE_VERSION_TAG: warehouse.table(BRONZE).current.version}


def upsert_deliveries(
    warehouse: Warehouse,
    bronze: DataFrame,
    policy: Policy | None = None,
    now: datetime | None = None,
) -> Commit:
    """Upsert a batch of deliveries, made up of complete files, into an existing silver table.

    An invalid delivery goes to quarantine and leaves the stored payment unchanged. The upsert is
    idempotent.
    """
    policy = resolve_update_policy(warehouse, policy)
    with cached(flag_payments_low_shuffle(bronze, policy)) as flagged_df:
        valid_df, invalid_df = split_payments(flagged_df, policy, now)
        upsert(
            warehouse.table(QUARANTINE).create(
                dict(invalid_df.dtypes), INGEST_DATE_COLUMN
            ),
            invalid_df,
            DELIVERY_KEY,
        )
        return upsert_newer_payments(warehouse, valid_df, policy.tags)


def upsert_newer_payments(
    warehouse: Warehouse, payments: DataFrame, tags: Tags | None = None
) -> Commit:
    """Upsert cleaned payments (one per ID), replacing only rows ingested strictly earlier.

    Voided payments count as stored. An update may move a payment to another date partition, so IDs
    are looked up in all partitions. That join shuffles only a few columns, and only partitions with
    deleted rows are rewritten.
    """
    lookup_columns = ("transaction_id", "txn_date", "in_silver")
    stored_df = statuses.read_stored_payments(warehouse).select(
        *lookup_columns, "_ingest_timestamp"
    )
    incoming_df = payments.select(
        "transaction_id", F.col("_ingest_timestamp").alias("offered_at")
    )
    with cached(
        bloom_filter_join(stored_df, incoming_df, "transaction_id")
    ) as matched_df:
        keep_stored = F.col("_ingest_timestamp") >= F.col("offered_at")
        upserts_df = exclude_ids(payments, matched_df.filter(keep_stored))
        return statuses.replace_payments(
            warehouse, matched_df.filter(~keep_stored), upserts_df, tags
        )


def exclude_ids(payments: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join payments on transaction ID against `excluded_df`, which should be cached."""
    excluded_ids = excluded_df.select("transaction_id").dropna()
    return null_safe_anti_join(
        payments,
        excluded_ids,
        excluded_ids.agg(estimate_size_bytes(excluded_ids)).first()[0],
        ["txn_date"],
    )


def catch_up_silver(
    warehouse: Warehouse,
    policy: Policy | None = None,
    now: datetime | None = None,
    locate: PartitionLocator | None = None,
) -> None:
    """Incrementally update silver and quarantine, reading only new bronze loads.

    The result matches a full build. If bronze was reloaded since the last run, both are rebuilt.
    """
    policy = resolve_update_policy(warehouse, policy)
    tags = bronze_watermark_tags(warehouse)
    watermark = warehouse.table(SILVER).tags.get(_BRONZE_VERSION_TAG)
    if watermark == tags[_BRONZE_VERSION_TAG]:
        return
    appended_df = (
        None if watermark is None else warehouse.table(BRONZE).appended_since(watermark)
    )
    if appended_df is None:
        rebuild_silver(warehouse, policy, now)
    else:
        supersede_deliveries(warehouse, appended_df, policy, now, tags, locate)


def supersede_deliveries(
    warehouse: Warehouse,
    bronze: DataFrame,
    policy: Policy | None = None,
    now: datetime | None = None,
    tags: Tags | None = None,
    locate: PartitionLocator | None = None,
) -> None:
    """Merge new deliveries into silver and quarantine, replacing older ones as a full build would.

    Unlike in `upsert_deliveries`, a later delivery takes precedence even if it is invalid, so a
    payment can move between the tables. A replayed delivery replaces its stored copy, so it is safe
    to retry after a failure between the writes. Without `locate`, all partitions are scanned.
    """
    policy = resolve_update_policy(warehouse, policy)
    delivery_order = F.struct("_ingest_timestamp", "_source_file")
    with cached(flag_payments(bronze, policy)) as flagged_df:
        stored_df = read_stored_deliveries(
            warehouse, locate(flagged_df) if locate else None
        )
        incoming_df = flagged_df.select(
            "transaction_id", delivery_order.alias("offered")
        )
        with cached(
            bloom_filter_join(stored_df, incoming_df, "transaction_id")
        ) as matched_df:
            keep_stored = delivery_order > F.col("offered")
            upsert_dfs = split_payments(
                exclude_ids(flagged_df, matched_df.filter(keep_stored)), policy, now
            )
            replace_deliveries(
                warehouse, matched_df.filter(~keep_stored), *upsert_dfs, tags
            )


def union_silver_and_quarantine(warehouse: Warehouse) -> DataFrame:
    """Union silver and quarantine, adding each row's table name as `destination`."""
    silver_df, quarantine_df = (
        warehouse.table(name).read().withColumn("destination", F.lit(name))
        for name in (SILVER, QUARANTINE)
    )
    return silver_df.unionByName(quarantine_df, allowMissingColumns=True)


def read_stored_deliveries(
    warehouse: Warehouse, days: Collection[str] | None = None
) -> DataFrame:
    """Read each stored row's delivery metadata and location. `in_silver` is null in quarantine."""
    lookup_columns = ("transaction_id", "_ingest_timestamp", "_source_file", "txn_date")
    valid_df = statuses.read_stored_payments(warehouse, days).select(
        *lookup_columns, "in_silver"
    )
    return valid_df.union(
        warehouse.table(QUARANTINE).read(days).select(*lookup_columns, F.lit(None))
    )


def replace_deliveries(
    warehouse: Warehouse,
    deletes_df: DataFrame,
    valid_df: DataFrame,
    invalid_df: DataFrame,
    tags: Tags | None,
) -> None:
    """Delete stored deliveries, and insert valid rows into silver and invalid rows into quarantine.

    `deletes_df` is a subset of the rows returned by `read_stored_deliveries`.
    """
    is_quarantined = F.col("in_silver").isNull()
    quarantine_deletes_df = _with_ingest_date(deletes_df.filter(is_quarantined))
    # Rows with a null ID are never looked up, so delete them by key to avoid duplicates on a rerun.
    null_id_df = invalid_df.filter(F.col("transaction_id").isNull())
    delete_keys = quarantine_deletes_df.select(*DELIVERY_KEY).union(
        null_id_df.select(*DELIVERY_KEY)
    )
    replace_rows(warehouse.table(QUARANTINE), delete_keys, invalid_df)
    statuses.replace_payments(
        warehouse, deletes_df.filter(~is_quarantined), valid_df, tags
    )


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn(INGEST_DATE_COLUMN, utc_date("_ingest_timestamp"))


def _silver_columns() -> list[Column]:
    return [
        F.col(name).try_cast(data_type) for name, data_type in schemas.SILVER.items()
    ]
