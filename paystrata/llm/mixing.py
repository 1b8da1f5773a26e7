"""Resample a corpus to match both domain and source target proportions, using only Spark SQL.

Each document has a soft assignment to domains, given by its posterior, and exactly one source. Its
sampling rate is its expected number of copies. Rates minimise the sum over domains and sources of

    (expected tokens - target tokens)^2 / tokens available

by projected gradient descent. Each step runs one aggregation, then updates each document's rate
from the residuals of its groups. Per-source statistics stay in a DataFrame, so the number of
sources is unbounded; only the domain totals are collected to the driver.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.domains import DomainModel, compute_domain_posteriors
from paystrata.llm.expressions import typed_literal, argmax_label, total, uniform_draw
from paystrata.llm.hot_keys import max_rows_per_key
from paystrata.operators.joins import (
    BROADCAST_BYTES,
    with_join_hint,
    salted_join_with_hot_keys,
)
from paystrata.operators.reuse import materialize, materialize_with_metrics
from paystrata.operators.skew import find_hot_keys

# Fallback group for null sources and sources missing from the weight mapping.
OTHER_SOURCES = "(other)"

TokenCounts = dict[str, float]
# Weights by name, or a function of a group's available tokens that accepts a number or a Column.
Weights = Mapping[str, float] | Callable[[Any], Any]

# A document's memberships sum to two, which bounds the curvature. Any step size below 1 converges.
_STEP_SIZE = 0.75
# Computing rates replays all steps since the last materialization, so materialize periodically.
_STEPS_PER_STAGE = 10
# Upper bound on the in-memory size of one source's statistics, excluding its name.
_BYTES_PER_SOURCE = 256
# Ignore the lowest-coverage groups, up to this token share, so they don't limit all the others.
_NEGLIGIBLE_SHARE = 0.01


class Mix(NamedTuple):
    """Documents with their sampling rates, and `targeted` and `expected` token counts per domain.

    `sources` holds the `available`, `targeted` and `expected` token counts per `source`.
    """

    documents: DataFrame
    targeted: TokenCounts
    expected: TokenCounts
    sources: DataFrame


def temperature_weights(exponent: float) -> Weights:
    """Weight groups by `available**exponent`: 1 preserves their proportions and 0 is uniform."""
    return lambda available: available**exponent


def mix_to_targets(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Weights,
    source_weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 0.001,
    max_steps: int = 100,
    broadcast_bytes: int = BROADCAST_BYTES,
    grow: bool = False,
) -> Mix:
    """Fit sampling rates in [0, `max_rate`] to allocate `budget` times the corpus tokens by weight.

    Groups without a weight get a target of zero, and weights of absent groups are ignored. If
    `source_weights` is a function, every source gets its own target. Fitting stops when every total
    is within `tolerance` of its target. Infeasible targets yield the least-squares solution,
    reported in `expected`. A salted join is used if the source table exceeds `broadcast_bytes`.

    With `grow`, the budget increases to the largest value at which every source and domain can meet
    its target, ignoring low-coverage groups that together hold 1% of tokens. It never decreases.

    `documents` has the rows of `compute_domain_posteriors`, with the same edge-case handling, plus
    the most likely `domain`, the `rate`, and `copies`: the rate stochastically rounded using a hash
    of the id. Documents with no tokens still get a rate based on their groups.
    """
    posteriors = materialize(compute_domain_posteriors(docs, model)).withColumn(
        "group", _source_group(source_weights)
    )
    sources, available, size_bytes = _compute_source_targets(
        posteriors, model.domains, source_weights, budget
    )
    targets = _allocate_tokens(
        budget * sum(available.values()), domain_weights, available
    )
    if grow:
        coverage = min(
            _min_source_coverage(sources), _min_domain_coverage(available, targets)
        )
        scale = max(max_rate * coverage / max(budget * coverage, 1), 1)
        budget, targets = budget * scale, {
            name: targets[name] * scale for name in targets
        }
        sources = sources.withColumn("targeted", F.col("targeted") * scale)
    hot_keys = (
        find_hot_keys(posteriors, F.col("group"), max_rows_per_key(posteriors))
        if size_bytes > broadcast_bytes
        else {}
    )

    posteriors = posteriors.withColumn("rate", F.lit(float(min(budget, max_rate))))
    pending_steps = []
    previous = None
    for _ in range(max_steps + 1):
        hinted_sources = with_join_hint(sources, size_bytes, broadcast_bytes)
        joined = salted_join_with_hot_keys(
            posteriors, hinted_sources, "group", "doc_id", hot_keys
        )
        doc_rates = joined.withColumn(
            "rate", _apply_gradient_steps(pending_steps, max_rate)
        ).select(posteriors.columns)
        if len(pending_steps) == _STEPS_PER_STAGE:
            doc_rates = posteriors = materialize(doc_rates)
            pending_steps = []
        sources, expected, max_errors = _materialize_and_aggregate(
            _update_source_residuals(
                _tokens_by_source(doc_rates, model.domains),
                hinted_sources,
                len(pending_steps),
            ),
            model.domains,
            miss=_max_relative_error_expr("expected", "targeted"),
            change=_max_relative_error_expr("expected", "before"),
        )
        stalled = (
            previous
            and max(_max_relative_error(expected, previous), max_errors["change"])
            <= tolerance / 20
        )
        if (
            stalled
            or max(_max_relative_error(expected, targets), max_errors["miss"])
            <= tolerance
        ):
            break
        pending_steps.append(
            [
                (expected[domain] - targets[domain]) / (available[domain] or 1)
                for domain in available
            ]
        )
        previous = expected

    documents = doc_rates.select(
        "doc_id",
        "source",
        "n_tokens",
        argmax_label(model.domains, F.col("posterior")).alias("domain"),
        "posterior",
        "rate",
        F.floor(F.col("rate") + uniform_draw("mix", "doc_id")).alias("copies"),
    )
    by_source = sources.selectExpr(
        "group AS source", "available", "targeted", "expected"
    )
    return Mix(documents, targets, expected, by_source)


def _source_group(weights: Weights) -> Column:
    source = F.col("source")
    has_target = source.isNotNull() if callable(weights) else source.isin(list(weights))
    return F.when(has_target, source).otherwise(OTHER_SOURCES)


def _compute_source_targets(
    posteriors: DataFrame, domains: list[str], weights: Weights, budget: float
) -> tuple[DataFrame, TokenCounts, int]:
    """Return the initial source table, tokens per domain, and the estimated table size in bytes."""
    tokens = F.col("expected")
    if callable(weights):
        weight = weights(tokens)
    else:
        weight = typed_literal(dict(weights), "map<string, double>")[F.col("group")]
    source_totals = _tokens_by_source(
        posteriors.withColumn("rate", F.lit(1.0)), domains
    )
    source_totals, available, metrics = _materialize_and_aggregate(
        source_totals.withColumn("weight", F.zeroifnull(F.when(tokens > 0, weight))),
        domains,
        lightest=F.min("weight"),
        whole=F.sum("weight"),
        size=F.sum(F.octet_length("group") + _BYTES_PER_SOURCE),
    )
    if metrics["lightest"] < 0:
        raise ValueError("weights must not be negative")
    tokens_per_weight = budget * sum(available.values()) / (metrics["whole"] or 1)
    sources = source_totals.withColumns(
        {
            "available": tokens,
            "targeted": F.col("weight") * tokens_per_weight,
            "misses": F.array().cast("array<double>"),
        }
    )
    return sources, available, metrics["size"]


def _allocate_tokens(
    token_budget: float, weights: Weights, available: TokenCounts
) -> TokenCounts:
    if callable(weights):
        weights = {name: weights(count) for name, count in available.items() if count}
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    effective_weights = {
        name: weights.get(name, 0) if count else 0 for name, count in available.items()
    }
    total_weight = sum(effective_weights.values()) or 1
    return {
        name: token_budget * weight / total_weight
        for name, weight in effective_weights.items()
    }


def _min_source_coverage(sources: DataFrame) -> float:
    """Return the lowest available-to-target token ratio, ignoring negligible sources."""
    coverage = F.try_divide("available", "targeted")
    tokens = F.col("available").cast("bigint")
    return (
        sources.agg(F.percentile(coverage, _NEGLIGIBLE_SHARE, tokens)).first()[0] or 0.0
    )


def _min_domain_coverage(available: TokenCounts, targets: TokenCounts) -> float:
    """Return the lowest available-to-target token ratio, ignoring negligible domains."""
    coverage = {
        name: available[name] / target for name, target in targets.items() if target
    }
    names = sorted(coverage, key=coverage.get)
    cumulative = list(accumulate(available[name] for name in names))
    eligible = (
        coverage[name]
        for name, tokens in zip(names, cumulative)
        if tokens > _NEGLIGIBLE_SHARE * cumulative[-1]
    )
    return next(eligible, 0.0)


def _tokens_by_source(doc_rates: DataFrame, domains: list[str]) -> DataFrame:
    """Sum the `expected` tokens per `group`, with a per-domain breakdown in `parts`."""
    weighted = doc_rates.selectExpr("group", "posterior", "rate * n_tokens AS tokens")
    domain_sums = (
        F.expr(f"sum(tokens * posterior[{index}])") for index in range(len(domains))
    )
    return weighted.groupBy("group").agg(
        F.sum("tokens").alias("expected"), F.array(*domain_sums).alias("parts")
    )


def _update_source_residuals(
    totals: DataFrame, sources: DataFrame, n_pending_steps: int
) -> DataFrame:
    """Update source totals and append the new residual to the pending residuals in `misses`."""
    previous = sources.selectExpr(
        "group", "available", "targeted", "misses", "expected AS before"
    )
    residual = F.expr("(expected - targeted) / greatest(available, 1)")
    residuals = F.array_append(F.slice("misses", 1, n_pending_steps), residual)
    return totals.join(previous, "group").withColumn("misses", residuals)


def _materialize_and_aggregate(
    sources: DataFrame, domains: list[str], **extra_aggs: Column
) -> tuple[DataFrame, TokenCounts, dict[str, float]]:
    """Return the materialized sources, tokens per domain and extra aggregates, with nulls as 0."""
    domain_sums = {
        f"part_{index}": F.expr(f"sum(parts[{index}])") for index in range(len(domains))
    }
    materialized, metrics = materialize_with_metrics(
        sources, **domain_sums, **extra_aggs
    )
    by_domain = {
        domain: metrics[name] or 0.0 for domain, name in zip(domains, domain_sums)
    }
    return materialized, by_domain, {name: metrics[name] or 0 for name in extra_aggs}


def _apply_gradient_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Apply gradient steps to a row's rate, clipping to [0, `max_rate`] after each step.

    `steps` holds the domain gradients, and the `misses` column holds those of the row's source.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        domain_gradient = total(
            F.zip_with(
                "posterior", step["domains"], lambda prob, residual: prob * residual
            )
        )
        updated_rate = rate - _STEP_SIZE * (
            domain_gradient + F.col("misses")[step["number"]]
        )
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    records = [
        {"number": index, "domains": residuals} for index, residuals in enumerate(steps)
    ]
    schema = "array<struct<number:int, domains:array<double>>>"
    return F.aggregate(typed_literal(records, schema), "rate", apply_step)


def _max_relative_error(actual: TokenCounts, reference: TokenCounts) -> float:
    return max(
        abs(actual[name] - count) / max(count, 1) for name, count in reference.items()
    )


def _max_relative_error_expr(actual_col: str, reference_col: str) -> Column:
    return F.expr(
        f"max(abs({actual_col} - {reference_col}) / greatest({reference_col}, 1))"
    )
