"""Column expressions for running models in pure Spark SQL."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts of any size as a single literal of SQL type `data_type`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def exp_shifted(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda maximum: F.transform(values, lambda x: F.exp(x - maximum)),
        )

    def normalize(weights: Column) -> Column:
        return let(
            total(weights),
            lambda weight_sum: F.transform(weights, lambda x: x / weight_sum),
        )

    return let(let(logits, exp_shifted), normalize)


def argmax_label(labels: list[str], probabilities: Column) -> Column:
    """Return the label with the highest probability, choosing the first on ties."""
    position = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
    return F.get(typed_literal(labels, "array<string>"), position - 1)


def uniform_draw(salt: str, *keys: str) -> Column:
    """Hash `keys` to a deterministic uniform value in [0, 1), independent across salts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(1 << 53)
