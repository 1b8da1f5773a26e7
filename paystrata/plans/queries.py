"""Entry points that run the medallion jobs on a directory of input tables.

Each takes a SparkSession and the directory, runs in a scratch warehouse, and returns its output.
"""

import uuid
from datetime import date, datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.exact import cast_decimals_to_double
from paystrata.operators.joins import lookup_side
from paystrata.operators.reuse import materialize
from paystrata.operators.rules import REASON_COLUMN
from paystrata.plans import bronze, gold, managed, medallion, reports, silver, statuses
from paystrata.plans.cleaning import conform
from paystrata.plans.drills import run_with_injected_failure
from paystrata.plans.policy import (
    RAW_COLUMN,
    DEFAULT_POLICY,
    Policy,
    get_enabled_rules,
    get_latest_rates,
    build_custom_policy,
)
from paystrata.plans.repairs import replay_quarantine
from paystrata.plans.retraction import retract_files
from paystrata.plans.tables import BRONZE, KPI_MART, MERCHANT_MART, QUARANTINE, SILVER
from paystrata.quality.gate import MIN_PASS_PCT, file_verdicts
from paystrata.schemas import PAYMENT_COLUMNS, SENDER_FIELDS
from paystrata.sources.archive import get_file_arrival_times, restore_files
from paystrata.sources.folders import new_scratch_path
from paystrata.sources.inputs import read_input_with_inferred_schema, read_input
from paystrata.sources.landing import CsvLayout, export_batches, read_batches
from paystrata.sources.synthetic import generate_payments_like
from paystrata.sources.warehouse import Warehouse, create_scratch_warehouse

QUARTER_END = date(2025, 4, 1)
TERMINAL_LAYOUT = CsvLayout(
    (*SENDER_FIELDS, "terminal_id"), required=("transaction_id",)
)
LOAD_TIMES = [datetime(2025, 5, day, tzinfo=timezone.utc) for day in (5, 9)]
APPEND_TIMES = [
    datetime(2025, 4, day, tzinfo=timezone.utc) for day in (6, 11, 16, 21, 26)
]
UPDATE_TIMES = [datetime(2025, 4, day, tzinfo=timezone.utc) for day in (3, 16)]


def synthetic_lookalike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate raw payments for load tests, matching silver's volumes per merchant and day.

    IDs, users and amounts are synthetic, and a few amounts are deliberately negated or inflated.
    """
    return generate_payments_like(read_input(spark, data_dir, "silver_txns"))


def landing_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw payments as daily CSV batches and read them back.

    The export uses the senders' file format. All values round-trip, except that empty strings are
    read back as null. Rows without a parseable timestamp go to `batch_undated`.
    """
    landing_dir = new_scratch_path(spark, "landing")
    batches = export_batches(read_input(spark, data_dir, "bronze_txns"), landing_dir)
    return read_batches(spark, landing_dir, batches)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the landing files and return the bronze table.

    Records are stored unmodified with their source file, so they can be reprocessed at any time.
    Files whose header doesn't contain exactly the sender fields are rejected.
    """
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), _temp_schema_name()
    )
    bronze.reload_bronze(warehouse, _restore_landing_dir(spark, data_dir))
    return warehouse.table(BRONZE).read().select(*SENDER_FIELDS, "_source_file")


def bronze_schema_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload bronze with a new `terminal_id` column, accepting any file that has payment IDs.

    This handles schema evolution when senders add or drop a column. The old table stays in place
    until the new one is complete.
    """
    warehouse = create_scratch_warehouse(spark)
    landing_dir = _restore_landing_dir(spark, data_dir)
    bronze.reload_bronze(warehouse, landing_dir)
    bronze.reload_bronze(warehouse, landing_dir, TERMINAL_LAYOUT)
    return (
        warehouse.table(BRONZE).read().select(*TERMINAL_LAYOUT.fields, "_source_file")
    )


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental loads and return the bronze table.

    The second load fails once and is retried, and the last finds no new files. Files land in
    arrival order, including late-arriving files in older directories. Each is loaded exactly once,
    and `load_no` identifies the load that ingested it.
    """
    warehouse = create_scratch_warehouse(spark)
    landing_dir = new_scratch_path(spark, "landing")
    early_df, middle_df, late_df = _split_by_time(
        _read_lines_with_arrival_time(spark, data_dir), "arrived_at", LOAD_TIMES
    )

    def load(target: Warehouse) -> None:
        bronze.load_new_files(target, landing_dir)

    restore_files(early_df, landing_dir)
    load(warehouse)
    restore_files(middle_df, landing_dir)
    run_with_injected_failure(load, warehouse, stop_at=BRONZE)
    load(warehouse)
    restore_files(late_df, landing_dir)
    load(warehouse)
    load(warehouse)
    return (
        warehouse.table(BRONZE)
        .read()
        .select(*SENDER_FIELDS, "_source_file", bronze.LOAD_NO)
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table in five-day batches, deduplicate it, and return its latest five commits.

    The history records when a table changed and by how many rows, and is retained across overwrites.
    """
    table = create_scratch_warehouse(spark).table(BRONZE)
    bronze_df = read_input(spark, data_dir, "bronze_txns")
    first_batch, *later_batches = _split_by_time(
        bronze_df, "_ingest_timestamp", APPEND_TIMES
    )
    table.overwrite(first_batch)
    for batch in later_batches:
        table.append(batch)
    table.overwrite(table.read().distinct())
    return table.history().drop("written_at").orderBy(F.desc("version")).limit(5)


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and standardise every bronze row, and convert amounts to USD.

    No rows are dropped or validated yet. Unparseable values become null for the rules to catch.
    """
    return cast_decimals_to_double(conform(read_input(spark, data_dir, "bronze_txns")))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from bronze and return the silver table.

    Each payment's latest delivery goes to silver if it passes all rules, otherwise to quarantine.
    """
    return _read_payments(_build_cleaned_warehouse(spark, data_dir))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table produced by a full build from bronze.

    Each row has one flag per rule and lists the rules it failed, so that it can be diagnosed and
    repaired.
    """
    return _get_quarantined_rows(spark, data_dir, DEFAULT_POLICY)


def silver_quarantine_plain_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table under plain SQL null semantics, for comparison with SQL jobs.

    Null IDs are deduplicated as one key, and rows whose validation result is null are not routed.
    """
    return _get_quarantined_rows(
        spark, data_dir, Policy(merge_null_ids=True, undecided_fails=False)
    )


def silver_own_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and quarantine with the latest FX rates and the analysts' custom rules.

    Only the first of two runs is passed the policy. The second reads it from the table metadata,
    and the result matches a single run over all deliveries.
    """
    rules_df, rates_df = (
        read_input(spark, data_dir, name) for name in ("dq_rules", "fx_rates")
    )
    deliveries = read_input(spark, data_dir, "bronze_txns")
    initial_df, incremental_df = _split_by_time(
        deliveries, "_ingest_timestamp", UPDATE_TIMES[-1:]
    )
    policy = build_custom_policy(
        get_enabled_rules(rules_df), get_latest_rates(rates_df)
    )
    warehouse = create_scratch_warehouse(spark)
    silver.build_silver(warehouse, initial_df, policy)
    silver.supersede_deliveries(warehouse, incremental_df)
    columns = (
        "transaction_id",
        "_source_file",
        "txn_date",
        "amount",
        "currency",
        "amount_usd",
    )
    return cast_decimals_to_double(
        silver.union_silver_and_quarantine(warehouse).select(
            *columns, "destination", REASON_COLUMN
        )
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze deliveries into the existing silver table and return it.

    This avoids a rebuild. A valid delivery replaces a stored payment only if it was ingested later.
    """
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    silver.upsert_deliveries(warehouse, read_input(spark, data_dir, "bronze_txns"))
    return _read_payments(warehouse)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair known format errors in quarantined payments and return the outcome for each.

    Payments that now pass are moved to silver, so formatting errors don't understate revenue.
    """
    return cast_decimals_to_double(
        replay_quarantine(_build_cleaned_warehouse(spark, data_dir))
    )


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status notices to silver and return the remaining payments with their `change_id`.

    Each payment's latest notice updates its status, or deletes it if voided. Notices with an
    unknown status or payment go to a rejects table.
    """
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    statuses.apply_notices(warehouse, read_input(spark, data_dir, "status_changes"))
    columns = ("transaction_id", "txn_date", "amount_usd", "status", "change_id")
    return cast_decimals_to_double(warehouse.table(SILVER).read().select(*columns))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each payment's statuses with their validity periods (SCD Type 2).

    This supports point-in-time queries on silver, even when notices arrive out of order.
    """
    history_table = create_scratch_warehouse(spark).table("status_history")
    history_table.overwrite(
        statuses.status_periods(*_read_payments_and_notices(spark, data_dir))
    )
    return history_table.read()


def gold_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the daily KPIs after applying the status notices.

    Original and restated values appear side by side, for consumers of the published figures.
    """
    return cast_decimals_to_double(
        statuses.restate_kpis(*_read_payments_and_notices(spark, data_dir))
    )


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's pending amount at quarter end, broken down by age.

    Only notices received by then are included, so the figures don't change after the books close.
    """
    payments, notices = _read_payments_and_notices(spark, data_dir)
    return cast_decimals_to_double(
        statuses.pending_by_age(payments, notices, QUARTER_END)
    )


def pending_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and USD total of pending payments at the end of each day.

    A steadily growing balance indicates a settlement backlog.
    """
    payments, notices = _read_payments_and_notices(spark, data_dir)
    periods = statuses.status_periods(payments, notices)
    return cast_decimals_to_double(statuses.pending_balance(payments, periods))


def gold_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant mart: counts, spend, customers and rates per merchant, category and day.

    Merchant reports read this small aggregate table instead of silver.
    """
    warehouse = create_scratch_warehouse(spark)
    gold.build_merchant_mart(warehouse, read_input(spark, data_dir, "silver_txns"))
    return _read_mart(warehouse, MERCHANT_MART)


def gold_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI mart: one row per day with revenue, volume, users, rates and the top category.

    Revenue includes completed payments only. The failure rate serves as the risk indicator.
    """
    warehouse = create_scratch_warehouse(spark)
    gold.build_kpi_mart(warehouse, read_input(spark, data_dir, "silver_txns"))
    return _read_mart(warehouse, KPI_MART)


def gold_daily_kpis_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs with one row for each category tied for first place.

    Use this to see all top categories. Do not sum the rows: tied days would be double-counted.
    """
    payments = read_input(spark, data_dir, "silver_txns")
    return cast_decimals_to_double(gold.daily_kpis(payments, keep_ties=True)).orderBy(
        "txn_date"
    )


def gold_merchant_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the merchant mart after new deliveries, flagging the rewritten days.

    The result matches a full rebuild, but files in unaffected partitions are not rewritten.
    """
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    gold.refresh_merchant_mart(warehouse)
    silver.upsert_deliveries(warehouse, read_input(spark, data_dir, "bronze_txns"))
    refreshed_days = gold.refresh_merchant_mart(warehouse)
    is_refreshed = F.col("txn_date").cast("string").isin(refreshed_days)
    return _read_mart(warehouse, MERCHANT_MART).withColumn("refreshed", is_refreshed)


def category_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by spend within each day.

    This is the full ranking behind the KPI mart's top category. Ties share a rank.
    """
    return cast_decimals_to_double(
        gold.rank_categories(read_input(spark, data_dir, "silver_txns"))
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spend.

    Totals are summed from the merchant mart's rounded daily amounts, so they reconcile to the cent.
    """
    merchant_mart = gold.merchant_daily(read_input(spark, data_dir, "silver_txns"))
    return cast_decimals_to_double(reports.top_merchants_by_spend(merchant_mart, 10))


def gold_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period summary and top five merchants, computed from the persisted marts.

    Every row repeats the period's revenue, volume, mean failure rate and peak day.
    """
    warehouse = create_scratch_warehouse(spark)
    payments = read_input(spark, data_dir, "silver_txns")
    gold.build_merchant_mart(warehouse, payments)
    gold.build_kpi_mart(warehouse, payments)
    merchant_mart = warehouse.table(MERCHANT_MART).read()
    kpi_mart = warehouse.table(KPI_MART).read()
    return cast_decimals_to_double(reports.business_report(merchant_mart, kpi_mart))


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files and read the KPI mart through the SQL catalog.

    A single call creates the schema and writes bronze, silver, quarantine and both marts.
    """
    landing_dir = _restore_landing_dir(spark, data_dir)
    schema_name = _temp_schema_name()
    medallion.run_medallion(
        spark, landing_dir, schema_name, new_scratch_path(spark, "warehouse")
    )
    return cast_decimals_to_double(
        spark.table(f"{schema_name}.{KPI_MART}").drop(gold.UPDATED_AT_COLUMN)
    )


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure at the first mart, resume the pipeline, and list the resulting tables.

    `written_by_run` shows that the resumed run reused completed layers instead of rebuilding them.
    """
    landing_dir = _restore_landing_dir(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")

    def run_pipeline(target: Warehouse) -> None:
        medallion.build_layers(target, landing_dir)

    run_with_injected_failure(
        run_pipeline, Warehouse(spark, warehouse_dir), stop_at=MERCHANT_MART
    )
    reopened_warehouse = Warehouse(spark, warehouse_dir)
    run_pipeline(reopened_warehouse)
    return medallion.list_layer_tables(reopened_warehouse)


def medallion_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five layers as managed tables in Parquet, then ORC, listing them after each run.

    The second run ingests more files and replaces the tables. Each table's directory contains
    exactly the rows visible through the catalog, so other tools can read it directly.
    """
    landing_dir = new_scratch_path(spark, "landing")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    cutoffs = [datetime(2025, 5, 6, tzinfo=timezone.utc)]
    batches = _split_by_time(
        _read_lines_with_arrival_time(spark, data_dir), "arrived_at", cutoffs
    )
    schema_name, listings = _temp_schema_name(), []
    for run_no, (lines, table_format) in enumerate(
        zip(batches, ("parquet", "orc")), start=1
    ):
        restore_files(lines, landing_dir)
        managed.build_managed_layers(
            spark, landing_dir, schema_name, table_format, warehouse_dir
        )
        listing = managed.list_managed_tables(spark, schema_name)
        listings.append(materialize(listing.select(F.lit(run_no).alias("run_no"), "*")))
    return listings[0].union(listings[1])


def medallion_update_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three batches of deliveries and notices, replay the first, and return the KPI mart.

    This is the daily incremental job. Notices take precedence over deliveries regardless of arrival
    order. The replay is idempotent: it changes no figures and does not restore voided payments.
    """
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    gold.refresh_marts(warehouse)
    delivery_batches = _split_by_time(
        read_input(spark, data_dir, "bronze_txns"), "_ingest_timestamp", UPDATE_TIMES
    )
    notice_batches = _split_by_time(
        read_input(spark, data_dir, "status_changes"), "received_at", UPDATE_TIMES
    )
    updates = list(zip(delivery_batches, notice_batches))
    for deliveries, notices in (*updates, updates[0]):
        medallion.update_layers(warehouse, deliveries, notices)
    return _read_mart(warehouse, KPI_MART)


def delivery_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract loaded files with a low pass rate and return the outcome for each affected payment.

    A payment falls back to its latest delivery in another file, or is `removed` if it has none.
    """
    warehouse = create_scratch_warehouse(spark)
    join_key = "transaction_id"
    warehouse.table(BRONZE).overwrite(read_input(spark, data_dir, "bronze_txns"))
    silver.rebuild_silver(warehouse)
    gold.refresh_marts(warehouse)
    file_quality_df = file_verdicts(warehouse.table(BRONZE).read(), MIN_PASS_PCT)
    failed_files = lookup_side(file_quality_df.filter("held").select("_source_file"))
    affected_df = (
        silver.union_silver_and_quarantine(warehouse)
        .dropna(subset=join_key)
        .join(failed_files, "_source_file")
    )
    retract_files(warehouse, failed_files)
    before_df = affected_df.selectExpr(
        join_key, "_source_file AS old_file", "destination AS old_destination"
    )
    after_df = silver.union_silver_and_quarantine(warehouse).selectExpr(
        join_key,
        "_source_file AS new_file",
        "destination AS new_destination",
        "amount_usd",
    )
    return cast_decimals_to_double(
        before_df.join(after_df, join_key, "left").fillna(
            {"new_destination": "removed"}
        )
    )


def _read_lines_with_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_input(spark, data_dir, "landing_lines")
    return lines.join(lookup_side(get_file_arrival_times(lines)), "file_path")


def _temp_schema_name() -> str:
    return f"paystrata_{uuid.uuid4().hex}"


def _restore_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    restore_files(read_input(spark, data_dir, "landing_lines"), landing_dir)
    return landing_dir


def _split_by_time(
    rows: DataFrame, moment: str, cutoffs: list[datetime]
) -> list[DataFrame]:
    """Split rows by the timestamp column `moment`. A row on a cutoff goes to the later interval."""
    timestamp = F.col(moment)
    range_filters = [
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(cutoffs)
    ]
    return [
        rows.filter(condition)
        for condition in (
            timestamp < cutoffs[0],
            *range_filters,
            timestamp >= cutoffs[-1],
        )
    ]


def _build_cleaned_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    silver.build_silver(
        warehouse, read_input_with_inferred_schema(spark, data_dir, "bronze_txns")
    )
    return warehouse


def _create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    silver.write_silver(warehouse, read_input(spark, data_dir, "silver_txns"))
    return warehouse


def _read_payments_and_notices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "silver_txns"), read_input(
        spark, data_dir, "status_changes"
    )


def _read_payments(warehouse: Warehouse) -> DataFrame:
    return cast_decimals_to_double(
        warehouse.table(SILVER).read().select(*PAYMENT_COLUMNS)
    )


def _get_quarantined_rows(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    silver.build_quarantine(
        warehouse,
        read_input_with_inferred_schema(spark, data_dir, "bronze_txns"),
        policy,
    )
    quarantine_df = warehouse.table(QUARANTINE).read()
    return cast_decimals_to_double(
        quarantine_df.drop(RAW_COLUMN, silver.INGEST_DATE_COLUMN, "_silver_timestamp")
    )


def _read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    return cast_decimals_to_double(
        warehouse.table(name).read().drop(gold.UPDATED_AT_COLUMN)
    )
