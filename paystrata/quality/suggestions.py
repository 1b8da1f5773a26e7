"""Infer candidate data quality rules from clean payments and evaluate them on incoming data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paystrata.functions.exact import percent
from paystrata.functions.sql_text import quoted
from paystrata.operators.reuse import materialize

TEXT_FIELDS = (
    "transaction_id",
    "user_id",
    "merchant_name",
    "merchant_category",
    "currency",
    "card_type",
    "country",
    "status",
)
NUMBER_FIELDS = ("amount", "amount_usd")

# Roughly how many occurrences a value needs to count as an allowed value or a determinant.
MIN_SUPPORT = 3

_DEPENDENCY_KEY = ("determinant", "dependent")


@dataclass(frozen=True)
class Tolerances:
    """Fractions of historical rows that may violate a suggested rule, to allow for noise."""

    null_share: float = 0.01
    tail_share: float = 0.001
    rare_value_share: float = 0.002
    stray_share: float = 0.05
    dependency_misses: float = 0.1


@dataclass(frozen=True)
class RuleSuggestion:
    """A candidate rule for one field. `condition` is SQL that can be used directly in a `Rule`."""

    kind: str
    field_name: str
    condition: str


def suggest_rules(
    history_df: DataFrame, incoming_df: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Infer rules from `history_df` and report failure rates on it and the typed `incoming_df`.

    Rule kinds are not_null, range, length, one_of and depends_on (an approximate functional
    dependency). A much higher failure rate on incoming data indicates a problem with that data.
    """
    profile = _profile_fields(history_df, tolerances)
    distinct_counts = {name: profile[name].distinct for name in TEXT_FIELDS}
    candidate_fields = [
        name
        for name, count in distinct_counts.items()
        if count * MIN_SUPPORT <= profile.rows
    ]
    allowed_values = _infer_allowed_values(
        history_df, candidate_fields, profile, tolerances
    )
    categorical_fields = sorted(allowed_values)

    fields = [*TEXT_FIELDS, *NUMBER_FIELDS]
    combined_df = history_df.select(*fields, F.lit(False).alias("is_new"))
    combined_df = combined_df.union(incoming_df.select(*fields, F.lit(True)))
    results = _evaluate_field_rules(
        combined_df, _suggest_field_rules(profile, allowed_values, tolerances)
    )
    results = results.union(
        _evaluate_dependencies(
            _count_value_pairs(combined_df, candidate_fields, categorical_fields),
            tolerances,
        )
    )
    return results.select(
        "kind",
        "field_name",
        "condition",
        percent(F.col("old_failed"), F.col("old_rows"), 2).alias("history_failed_pct"),
        F.col("new_rows").alias("checked_rows"),
        F.col("new_failed").alias("failed_rows"),
        percent(F.col("new_failed"), F.col("new_rows"), 2).alias("failed_pct"),
    )


def _profile_fields(history_df: DataFrame, tolerances: Tolerances) -> Row:
    """Return one Row of per-field non-null and distinct counts, and value or length quantiles."""
    quantiles = [tolerances.tail_share, 1 - tolerances.tail_share]
    measures = {name: F.length(name) for name in TEXT_FIELDS} | {
        n: F.col(n) for n in NUMBER_FIELDS
    }
    field_stats = [
        F.struct(
            F.count(name).alias("filled"),
            F.approx_count_distinct(name).alias("distinct"),
            F.percentile_approx(measure, quantiles).alias("span"),
        ).alias(name)
        for name, measure in measures.items()
    ]
    return history_df.agg(F.count("*").alias("rows"), *field_stats).first()


def _infer_allowed_values(
    history_df: DataFrame, fields: Sequence[str], profile: Row, tolerances: Tolerances
) -> dict[str, list[str]]:
    """Map each categorical field in `fields` to its frequent values.

    A field is categorical if frequent values cover nearly all its non-null rows, regardless of how
    many rare values it has. The frequency threshold bounds the number of values collected.
    """
    if not fields:
        return {}
    counts = (
        history_df.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    min_count = max(tolerances.rare_value_share * profile.rows, MIN_SUPPORT)
    frequent_by_field = (
        counts.dropna().filter(F.col("count") >= min_count).groupBy("field")
    )
    candidates = frequent_by_field.agg(
        F.sort_array(F.collect_list("value")), F.sum("count")
    ).collect()
    return {
        name: values
        for name, values, covered_rows in candidates
        if covered_rows >= (1 - tolerances.stray_share) * profile[name].filled
    }


def _suggest_field_rules(
    profile: Row, allowed_values: Mapping[str, list[str]], tolerances: Tolerances
) -> list[RuleSuggestion]:
    rules = []
    for name in (*TEXT_FIELDS, *NUMBER_FIELDS):
        if not profile[name].filled:
            continue
        if profile[name].filled >= (1 - tolerances.null_share) * profile.rows:
            rules.append(RuleSuggestion("not_null", name, f"{name} IS NOT NULL"))
        low, high = profile[name].span
        if name in NUMBER_FIELDS:
            kind = "range"
            predicate = f"{name} BETWEEN {low} AND {high}"
        elif allowed_values.get(name):
            kind = "one_of"
            predicate = f"{name} IN ({', '.join(map(quoted, allowed_values[name]))})"
        else:
            kind = "length"
            predicate = f"length({name}) BETWEEN {low} AND {high}"
        rules.append(RuleSuggestion(kind, name, f"{name} IS NULL OR {predicate}"))
    return rules


def _evaluate_field_rules(
    df: DataFrame, suggestions: Sequence[RuleSuggestion]
) -> DataFrame:
    """Count the historical and incoming rows that violate each rule, in a single scan."""
    is_new = F.col("is_new")
    violations = [~F.expr(rule.condition) for rule in suggestions]
    columns = {
        "kind": F.lit([rule.kind for rule in suggestions]),
        "field_name": F.lit([rule.field_name for rule in suggestions]),
        "condition": F.lit([rule.condition for rule in suggestions]),
    }
    for prefix, in_subset in (("old", ~is_new), ("new", is_new)):
        columns[f"{prefix}_rows"] = F.array_repeat(
            F.count_if(in_subset), len(suggestions)
        )
        columns[f"{prefix}_failed"] = F.array(
            *(F.count_if(in_subset & violation) for violation in violations)
        )
    totals = df.agg(*(column.alias(name) for name, column in columns.items()))
    return totals.select(F.inline(F.arrays_zip(*columns)))


def _count_value_pairs(
    df: DataFrame, determinants: Sequence[str], categorical_fields: Sequence[str]
) -> DataFrame:
    """Count historical and incoming rows per determinant (`given`) and dependent (`value`) pair."""

    def count_pairs(fields: Sequence[str]) -> DataFrame:
        pairs = [(a, b) for a in fields for b in categorical_fields if a != b]
        pair_arrays = F.array(*(F.array(F.lit(a), F.lit(b), a, b) for a, b in pairs))
        return (
            df.groupBy(*dict.fromkeys([*fields, *categorical_fields]))
            .agg(
                F.count_if(~F.col("is_new")).alias("old"),
                F.count_if("is_new").alias("new"),
            )
            .select(
                F.explode(pair_arrays.cast("array<array<string>>")).alias("cell"),
                "old",
                "new",
            )
        )

    # Categorical fields have few value combinations, so one aggregation covers all their pairs.
    categorical_counts = count_pairs(
        [name for name in determinants if name in categorical_fields]
    )
    other_counts = [
        count_pairs([name]) for name in determinants if name not in categorical_fields
    ]
    group_cols = (*_DEPENDENCY_KEY, "given", "value")
    return materialize(
        reduce(DataFrame.union, other_counts, categorical_counts)
        .groupBy(*(F.col("cell")[i].alias(name) for i, name in enumerate(group_cols)))
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .dropna()
    )


def _evaluate_dependencies(pair_counts: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Find approximate functional dependencies between fields and count their violations.

    Only determinant values that meet `MIN_SUPPORT` in the history are used. To be informative, a
    dependency must have less than half the error rate of always predicting the dependent's mode.
    """
    most_frequent = F.max(F.struct("old", "value", "new"))
    dependency_stats = (
        pair_counts.groupBy(*_DEPENDENCY_KEY, "given")
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            most_frequent.alias("usual"),
        )
        .filter(F.col("old") >= MIN_SUPPORT)
        .groupBy(*_DEPENDENCY_KEY)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum(F.col("old") - F.col("usual.old")).alias("old_failed"),
            F.sum("new").alias("new_rows"),
            F.sum(F.col("new") - F.col("usual.new")).alias("new_failed"),
        )
    )
    baseline_error_rates = (
        pair_counts.groupBy(*_DEPENDENCY_KEY, "value")
        .agg(F.sum("old").alias("old"))
        .groupBy(*_DEPENDENCY_KEY)
        .agg((1 - F.try_divide(F.max("old"), F.sum("old"))).alias("guess_misses"))
    )
    max_error_rate = F.least(
        F.lit(tolerances.dependency_misses), F.col("guess_misses") / 2
    )
    return (
        dependency_stats.join(baseline_error_rates, list(_DEPENDENCY_KEY))
        .filter(F.col("old_failed") < max_error_rate * F.col("old_rows"))
        .select(
            F.lit("depends_on"),
            "dependent",
            F.format_string(
                "%s is the usual one for its %s", "dependent", "determinant"
            ),
            *dependency_stats.drop(*_DEPENDENCY_KEY).columns,
        )
    )
