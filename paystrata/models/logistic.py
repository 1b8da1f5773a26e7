"""Logistic regression on coarse features, at a cost that hardly grows with the rows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.reuse import materialize_with_metrics

_MAX_CATEGORIES = 2**31 - 1


@dataclass(frozen=True)
class Classifier:
    """The fitted log odds: an intercept, a slope per number, a weight per value of a category."""

    intercept: float
    slopes: Mapping[str, float]
    weights: Mapping[str, Mapping[str, float]]

    def probability(self) -> Column:
        """The probability that a row's label is true, as a plain expression over its features."""
        terms = [slope * F.zeroifnull(name) for name, slope in self.slopes.items()]
        for name, levels in self.weights.items():
            table = F.from_json(F.lit(json.dumps(levels)), "map<string, double>")
            terms.append(F.zeroifnull(table[F.col(name)]))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_classifier(
    rows: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> Classifier:
    """Learn a boolean `label` from all rows that have one.

    Text features are categories, all others numbers, and a null says nothing. Rows that agree in
    all features are counted first and enter as one weighted example, so after one pass the solver
    works on at most the grid of feature values. Numbers should therefore be rounded. Every value of
    a category gets a weight, in sparse vectors. `penalty` is the precision of a normal prior on the
    weights, and so holds back those of rare values and fades as evidence grows.
    """
    counted = rows.filter(F.col(label).isNotNull()).groupBy(*features, label).count()
    # Half an example of either kind keeps the fit finite where a label never occurs.
    halves = rows.sparkSession.range(0, 2, 1, 1).selectExpr(
        f"id = 1 AS {label}", "0.5D AS count"
    )
    examples, measured = materialize_with_metrics(
        counted.unionByName(halves, allowMissingColumns=True).hint("rebalance"),
        weight=F.sum("count"),
    )
    kinds = dict(examples.dtypes)
    numbers = [name for name in features if kinds[name] != "string"]
    levels = [
        F.concat(F.lit(f"{name}="), name) for name in features if name not in numbers
    ]
    encoded = examples.select(
        *(F.zeroifnull(name).alias(name) for name in numbers),
        # A level that all rows share keeps the vocabulary from being empty.
        F.array_compact(F.array(F.lit("="), *levels)).alias("levels"),
        F.col(label).cast("double").alias("label"),
        "count",
    )
    strength = penalty / measured["weight"]
    steps = [
        CountVectorizer(
            inputCol="levels", outputCol="one_hot", vocabSize=_MAX_CATEGORIES
        ),
        VectorAssembler(inputCols=[*numbers, "one_hot"], outputCol="features"),
        LogisticRegression(
            weightCol="count", regParam=strength, standardization=False, tol=1e-4
        ),
    ]
    counter, _, model = Pipeline(stages=steps).fit(encoded).stages
    fitted = iter(model.coefficients.toArray().tolist())
    slopes = {name: next(fitted) for name in numbers}
    weights = {}
    for (name, level), weight in zip(
        (term.split("=", 1) for term in counter.vocabulary), fitted
    ):
        weights.setdefault(name, {})[level] = weight
    return Classifier(model.intercept + weights.pop("")[""], slopes, weights)
