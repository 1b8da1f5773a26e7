"""Entry points for running the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.exact import cast_decimals_to_double
from paystrata.operators.rules import PASSED_COLUMN, split_valid_invalid
from paystrata.plans import gold
from paystrata.plans.cleaning import conform, flag_payments, flag_rows
from paystrata.plans.policy import PAYMENT_RULES
from paystrata.plans.tables import KPI_MART, MERCHANT_MART
from paystrata.quality import audits, landing_checks, profile
from paystrata.quality.causes import failure_hotspots
from paystrata.quality.drift import daily_drift
from paystrata.quality.gate import apply_file_quality_gate
from paystrata.quality.load_audit import REJECTED_RECORDS, audit_load
from paystrata.quality.reconciliation import reconcile_marts
from paystrata.quality.registry import evaluate_registry_rules
from paystrata.quality.sampling import stratified_sample
from paystrata.quality.suggestions import suggest_rules
from paystrata.quality.volumes import load_volumes
from paystrata.sources.archive import restore_files
from paystrata.sources.folders import new_scratch_path
from paystrata.sources.inputs import read_input
from paystrata.sources.warehouse import create_scratch_warehouse


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records in each landing batch folder.

    Run before a load to find days that are missing or contain only empty files.
    """
    return landing_checks.batch_inventory(read_input(spark, data_dir, "landing_lines"))


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the expected fields.

    A reader that maps columns by position would load a reordered file into the wrong columns.
    """
    return landing_checks.header_verdicts(read_input(spark, data_dir, "landing_lines"))


def landing_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of landing records with too few or too many fields.

    Loading silently pads or truncates them, so the text and line number are saved for the sender.
    """
    lines = read_input(spark, data_dir, "landing_lines")
    rejected_table = create_scratch_warehouse(spark).table(REJECTED_RECORDS)
    rejected_table.overwrite(landing_checks.malformed_records(lines).hint("rebalance"))
    return rejected_table.read()


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a landing folder and report each file's header status and row counts per layer.

    The checks read the raw files, so the outcome of every line can be reported to the sender.
    """
    landing_dir = new_scratch_path(spark, "landing")
    restore_files(read_input(spark, data_dir, "landing_lines"), landing_dir)
    return audit_load(create_scratch_warehouse(spark), landing_dir)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five bronze rows as a quick sanity check after a load."""
    return profile.preview(_read_bronze(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, distinct values, lengths and formats for each sender field.

    This reveals shifted columns and format changes before any rule runs.
    """
    return profile.profile_fields(_read_bronze(spark, data_dir))


def bronze_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sender's six-hour load windows for missing loads and volume anomalies.

    Row-level rules cannot detect missing data. The windows extend to the latest load across all
    senders, so a stalled feed is detected too.
    """
    tables = {"main": "bronze_txns", "partner": "bronze_partner_txns"}
    main_df, partner_df = (
        read_input(spark, data_dir, name) for name in tables.values()
    )
    latest_ingest_time = (
        main_df.union(partner_df).agg(F.max("_ingest_timestamp")).scalar()
    )
    main_df, partner_df = (
        load_volumes(df, until=latest_ingest_time).select(
            F.lit(sender).alias("sender"), "*"
        )
        for sender, df in zip(tables, (main_df, partner_df))
    )
    return main_df.union(partner_df)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs, users and merchants that appear in more than 0.04% of bronze rows.

    This reveals placeholder IDs and pooled accounts. Counts are approximate.
    """
    keys = ("transaction_id", "user_id", "merchant_name")
    return profile.frequent_values(
        _read_bronze(spark, data_dir), keys, min_share=0.0004
    )


def dq_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven rule flags and the overall pass/fail result for every bronze row.

    Duplicates are included, so this reflects source data quality before deduplication.
    """
    flag_cols = [rule.name for rule in PAYMENT_RULES]
    flagged_df = flag_rows(_read_bronze(spark, data_dir))
    return flagged_df.select(
        "transaction_id", "_source_file", *flag_cols, PASSED_COLUMN
    )


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that fail each rule, and those that fail only that rule.

    The second count is the number of rows that would pass if that issue alone were fixed.
    """
    return cast_decimals_to_double(
        audits.rule_failures(flag_rows(_read_bronze(spark, data_dir)), PAYMENT_RULES)
    )


def dq_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five files, merchants or other values by failure concentration for each rule.

    This distinguishes a faulty file or terminal from failures spread across the dataset.
    """
    return failure_hotspots(flag_rows(_read_bronze(spark, data_dir)), PAYMENT_RULES)


def dq_registry_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the analyst-defined rules in `dq_rules` against bronze.

    Adding a rule requires no code change, and an invalid rule does not block the others.
    """
    return evaluate_registry_rules(
        _read_bronze(spark, data_dir), read_input(spark, data_dir, "dq_rules")
    )


def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules from silver and evaluate them against bronze.

    Suggestions cover ranges, lengths, allowed values and dependencies, for an analyst to review.
    """
    history_df = read_input(spark, data_dir, "silver_txns")
    return cast_decimals_to_double(
        suggest_rules(history_df, conform(_read_bronze(spark, data_dir)))
    )


def dq_silent_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that cleaning would silently drop under standard SQL null semantics.

    They have a null ID or a null validation result, and would reach neither silver nor quarantine.
    """
    return audits.rows_at_risk(_read_bronze(spark, data_dir))


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs and whether their records conflict.

    Exact duplicates are harmless. For conflicting ones, metrics depend on which record is kept.
    """
    return audits.repeated_ids(_read_bronze(spark, data_dir))


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by outcome: valid, quarantined or dropped as a duplicate.

    The three counts sum to the bronze total, showing that cleaning lost no rows.
    """
    return cast_decimals_to_double(
        audits.reconcile_row_counts(_read_bronze(spark, data_dir))
    )


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined payments by combination of failed rules.

    The most frequent combinations rank first, to prioritize follow-up with senders.
    """
    _, quarantined_df = split_valid_invalid(
        flag_payments(_read_bronze(spark, data_dir)), PAYMENT_RULES
    )
    return audits.reason_counts(quarantined_df)


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's pass rate and whether the quality gate held it back.

    A file with a pass rate below 80% is considered unreliable, so even its valid rows are held.
    """
    return cast_decimals_to_double(
        apply_file_quality_gate(
            create_scratch_warehouse(spark), _read_bronze(spark, data_dir)
        )
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each day's ingested data and the silver baseline.

    This catches issues that pass row-level validation, such as amounts sent in cents.
    """
    return daily_drift(
        _read_bronze(spark, data_dir), read_input(spark, data_dir, "silver_txns")
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant and KPI marts and reconcile them with silver by day.

    Counts must match exactly. USD totals may differ due to rounding to cents.
    """
    warehouse = create_scratch_warehouse(spark)
    silver = read_input(spark, data_dir, "silver_txns")
    gold.build_merchant_mart(warehouse, silver)
    gold.build_kpi_mart(warehouse, silver)
    merchant_mart = warehouse.table(MERCHANT_MART).read()
    kpi_mart = warehouse.table(KPI_MART).read()
    return cast_decimals_to_double(reconcile_marts(silver, merchant_mart, kpi_mart))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 25 payments per merchant category and status.

    Stratifying ensures rare groups get manual review; `weight` extrapolates to all of silver.
    """
    strata_cols = ("merchant_category", "status")
    silver = read_input(spark, data_dir, "silver_txns")
    payments = silver.select(
        "transaction_id", *strata_cols, "txn_timestamp", "amount_usd"
    )
    return cast_decimals_to_double(
        stratified_sample(payments, strata_cols, "transaction_id", size=25)
    )


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_txns")
