"""Find likely root causes of rule failures so that the sender can fix them upstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.ranking import top_per_group
from paystrata.operators.reuse import materialize_with_metrics
from paystrata.operators.rules import Rule

ROOT_CAUSE_FIELDS = (
    "_source_file",
    "merchant_name",
    "merchant_category",
    "country",
    "card_type",
)


def failure_hotspots(
    flagged: DataFrame,
    rules: Sequence[Rule],
    fields: Sequence[str] = ROOT_CAUSE_FIELDS,
    top_n: int = 5,
    min_evidence: float = 12.0,
) -> DataFrame:
    """For each rule, rank the values of string `fields` whose failures most exceed the overall rate.

    `evidence` is the Poisson log-likelihood ratio of a value's failures against `expected_rows`.
    The probability of reaching that score by chance is below exp(-evidence), so the default
    threshold makes false positives unlikely even across thousands of merchants.
    """
    rule_names = [rule.name for rule in rules]
    counts, totals = materialize_with_metrics(
        flagged.unpivot(rule_names, list(fields), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(
            F.count("*").alias("checked_rows"),
            *(F.count_if(~F.col(n)).alias(n) for n in rule_names),
        ),
        **{name: F.zeroifnull(F.sum(name)) for name in ("checked_rows", *rule_names)},
    )
    baseline_rates = {
        name: totals[name] / (totals["checked_rows"] or 1) for name in rule_names
    }
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.col(name).alias("failed_rows"),
            (F.col("checked_rows") * rate).alias("expected_rows"),
        )
        for name, rate in baseline_rates.items()
    ]
    failed = F.col("failed_rows")
    expected = F.col("expected_rows")
    log_likelihood_ratio = F.when(
        failed > expected, failed * F.ln(failed / expected) - failed + expected
    )
    hotspots = (
        counts.select(
            "field_name", "field_value", "checked_rows", F.inline(F.array(*rule_stats))
        )
        .select(
            "rule_name", "field_name", "field_value", "checked_rows", failed, expected
        )
        .withColumn("evidence", log_likelihood_ratio)
        .filter(F.col("evidence") >= min_evidence)
    )
    order_by = [F.desc("evidence"), "field_name", F.asc_nulls_last("field_value")]
    return top_per_group(hotspots, ["rule_name"], order_by, top_n, "suspect_rank")
