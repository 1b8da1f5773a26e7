"""Validate rows against named data quality rules and split them into valid and invalid sets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED_COLUMN = "_dq_passed"
REASON_COLUMN = "_quarantine_reason"


class Check(Protocol):
    """Rule interface: a `name` for failure reasons, a `flag` column name, and a predicate."""

    name: str
    flag: str

    def holds(self) -> Column:
        """Return the rule's predicate, which evaluates to true, false, or null if unknown."""


@dataclass(frozen=True)
class Rule:
    """A SQL or Column condition that valid rows satisfy. The flag column is named after the rule."""

    name: str
    condition: str | Column

    @property
    def flag(self) -> str:
        return self.name

    def holds(self) -> Column:
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


def apply_rules(
    df: DataFrame, rules: Sequence[Check], *, undecided_fails: bool = True
) -> DataFrame:
    """Add a pass flag for each rule, and `PASSED_COLUMN`, which is true when all rules pass.

    By default, a rule that evaluates to null fails, so every row either passes or fails.
    With `undecided_fails=False`, the flag stays null and `PASSED_COLUMN` may be null too.
    """
    flag_names = [rule.flag.lower() for rule in rules]
    reserved_names = {column.lower() for column in df.columns} | {PASSED_COLUMN}
    if conflicts := sorted(
        {
            name
            for name in flag_names
            if name in reserved_names or flag_names.count(name) > 1
        }
    ):
        raise ValueError(
            f"rule names must be unique and differ from the columns: {conflicts}"
        )
    flags = {
        rule.flag: (
            F.coalesce(rule.holds(), F.lit(False)) if undecided_fails else rule.holds()
        )
        for rule in rules
    }
    return df.withColumns(flags).withColumn(
        PASSED_COLUMN, reduce(and_, map(F.col, flags), F.lit(True))
    )


def concat_rule_names(
    rules: Sequence[Check], predicate: Callable[[Column], Column]
) -> Column:
    """Return the comma-separated names of rules whose flag satisfies `predicate`, in rule order."""
    return F.concat_ws(
        ", ", *(F.when(predicate(F.col(rule.flag)), rule.name) for rule in rules)
    )


def failure_reason(rules: Sequence[Check]) -> Column:
    """Return the names of the rules that a flagged row failed, or null if it passed."""
    return F.when(~F.col(PASSED_COLUMN), concat_rule_names(rules, lambda flag: ~flag))


def split_valid_invalid(
    flagged_df: DataFrame, rules: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows without flags, and the invalid rows with flags and `REASON_COLUMN`."""
    valid_df = flagged_df.filter(F.col(PASSED_COLUMN)).drop(
        PASSED_COLUMN, *(rule.flag for rule in rules)
    )
    invalid_df = flagged_df.filter(~F.col(PASSED_COLUMN)).withColumn(
        REASON_COLUMN, failure_reason(rules)
    )
    return valid_df, invalid_df
