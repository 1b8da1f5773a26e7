"""Audit bronze cleaning: report rule failures and reconcile row counts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.exact import percent
from paystrata.operators.joins import lookup_side
from paystrata.operators.rules import (
    PASSED_COLUMN,
    REASON_COLUMN,
    Rule,
    concat_rule_names,
)
from paystrata.plans.cleaning import flag_payments, flag_rows
from paystrata.plans.policy import DEFAULT_POLICY, Policy
from paystrata.plans.tables import BRONZE, QUARANTINE, SILVER
from paystrata.schemas import SENDER_FIELDS
from paystrata.sources.warehouse import Warehouse


def rule_failures(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's failure count, failure rate and count of rows failing only that rule."""
    failed_rule_count = sum((~F.col(rule.flag)).cast("int") for rule in rules)
    rule_stats = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(~F.col(rule.flag)).alias("failed_rows"),
            F.count_if(~F.col(rule.flag) & (F.col("faults") == 1)).alias(
                "sole_failures"
            ),
        )
        for rule in rules
    ]
    return (
        flagged.withColumn("faults", failed_rule_count)
        .agg(F.array(*rule_stats).alias("lines"), F.count("*").alias("rows"))
        .select(F.inline("lines"), "rows")
        .withColumn("failed_pct", percent(F.col("failed_rows"), F.col("rows"), 2))
        .drop("rows")
    )


def reconcile_row_counts(
    bronze: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row that counts every bronze row as clean, quarantined or a dropped duplicate.

    The pass rate is reported against both all bronze rows and the deduplicated rows.
    """
    counts = flag_payments(bronze, policy).agg(
        F.count_if(PASSED_COLUMN).alias("silver_rows"),
        F.count_if(~F.col(PASSED_COLUMN)).alias("quarantine_rows"),
        F.count("*").alias("kept_rows"),
    )
    return _with_pass_rates(
        counts.withColumn("bronze_rows", bronze.agg(F.count("*")).scalar())
    )


def reconcile_stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Like `reconcile_row_counts`, but using the current tables' counts verified at write time.

    Payments later voided by a notice are included in `dropped_copies`.
    """
    bronze_rows, silver_rows, quarantine_rows = (
        warehouse.table(name).current.table_rows
        for name in (BRONZE, SILVER, QUARANTINE)
    )
    columns = ["bronze_rows", "silver_rows", "quarantine_rows", "kept_rows"]
    counts = warehouse.spark.createDataFrame(
        [(bronze_rows, silver_rows, quarantine_rows, silver_rows + quarantine_rows)],
        columns,
    )
    return _with_pass_rates(counts)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per combination of failed rules, ranked by descending frequency."""
    rank_window = Window.orderBy(F.desc("row_count"), REASON_COLUMN)
    counts = quarantine.groupBy(REASON_COLUMN).agg(F.count("*").alias("row_count"))
    return counts.withColumn("reason_rank", F.row_number().over(rank_window))


def repeated_ids(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Report each duplicate transaction id with its row, distinct version and source file counts.

    Ids are counted first so that only rows with duplicate ids are parsed and compared.
    """
    rows_with_id = bronze.filter(F.col("transaction_id").isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    duplicates = rows_with_id.join(
        lookup_side(duplicate_ids), "transaction_id", "left_semi"
    )
    return (
        flag_rows(duplicates.withColumn("text", F.struct(*SENDER_FIELDS)), policy)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("text").alias("versions"),
            F.count_distinct("_source_file").alias("files"),
            F.min("_ingest_timestamp").alias("first_ingested"),
            F.max("_ingest_timestamp").alias("last_ingested"),
            F.count_if(PASSED_COLUMN).alias("passing_copies"),
        )
    )


def rows_at_risk(bronze: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return rows with a null id or null validation result, which naive SQL cleaning would drop."""
    has_null_id = F.col("transaction_id").isNull()
    return (
        flag_rows(bronze, replace(policy, undecided_fails=False))
        .filter(has_null_id | F.col(PASSED_COLUMN).isNull())
        .select(
            "transaction_id",
            "_source_file",
            F.when(has_null_id, "null_id").otherwise("undecided").alias("cause"),
            concat_rule_names(policy.rules, F.isnull).alias("undecided_rules"),
        )
    )


def _with_pass_rates(counts: DataFrame) -> DataFrame:
    bronze_rows = F.col("bronze_rows")
    deduplicated_rows = F.col("kept_rows")
    silver_rows = F.col("silver_rows")
    return counts.select(
        bronze_rows,
        silver_rows,
        "quarantine_rows",
        (bronze_rows - deduplicated_rows).alias("dropped_copies"),
        percent(silver_rows, bronze_rows, 1).alias("pass_rate_pct"),
        percent(silver_rows, deduplicated_rows, 1).alias("kept_pass_rate_pct"),
    )
