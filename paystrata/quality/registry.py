"""Evaluate rules stored in a registry table, so analysts can add checks without code changes."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.plans.policy import RAW_COLUMN, FieldRule, get_enabled_rules
from paystrata.schemas import SENDER_FIELDS

# Each rule adds expressions to a scan. Limit the rules per scan to keep the generated code small.
RULES_PER_SCAN = 100

_OUTCOME_SCHEMA = (
    "rule_name string, usable boolean, failed_rows bigint, failed_files bigint"
)


def evaluate_registry_rules(
    bronze: DataFrame, registry: DataFrame, rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Count the raw rows and files that fail each enabled rule. A null value fails every rule.

    A rule with an unknown field or kind, or a missing parameter, is reported as not `usable`.
    """
    raw_df = bronze.withColumn(RAW_COLUMN, F.struct(*SENDER_FIELDS))
    rules = get_enabled_rules(registry)
    batch_results = [
        _count_failures(raw_df, batch) for batch in batched(rules, rules_per_scan)
    ]
    if not batch_results:
        return bronze.sparkSession.createDataFrame([], _OUTCOME_SCHEMA)
    return reduce(DataFrame.union, batch_results)


def _count_failures(raw_df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Count failed rows and files per rule, pre-aggregating by file to avoid distinct counts."""
    file_aggs, rule_structs = [F.count("*")], []
    for rule in rules:
        failed_rows = failed_files = F.lit(None).cast("bigint")
        if not rule.fault:
            file_aggs.append(
                F.count_if(~F.coalesce(rule.holds(), F.lit(False))).alias(rule.flag)
            )
            failed_rows = F.zeroifnull(F.sum(rule.flag))
            failed_files = F.count_if(F.col(rule.flag) > 0)
        rule_structs.append(
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.lit(rule.fault is None).alias("usable"),
                failed_rows.alias("failed_rows"),
                failed_files.alias("failed_files"),
            )
        )
    counts_by_file = raw_df.groupBy("_source_file").agg(*file_aggs)
    return counts_by_file.agg(F.array(*rule_structs).alias("lines")).select(
        F.inline("lines")
    )
