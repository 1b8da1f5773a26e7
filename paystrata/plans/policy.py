"""Cleaning policy: data quality rules, exchange rates and their persistence in table tags."""

import json
import logging
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.parsing import parse_amount
from paystrata.functions.sql_text import quoted
from paystrata.operators.rules import Rule
from paystrata.plans.tables import SILVER
from paystrata.schemas import CURRENCIES, SENDER_FIELDS, STATUSES
from paystrata.sources.warehouse import Tags, Warehouse

log = logging.getLogger(__name__)

# Struct column holding a row's raw strings. Invalid rows keep it alongside their typed values.
RAW_COLUMN = "_raw"

# Exchange rates used to book payments, in USD per currency unit.
USD_RATES = {"EUR": Decimal("1.08"), "GBP": Decimal("1.27"), "CAD": Decimal("0.74")}

# Rules a payment must pass to enter silver, in the order they are listed in failure reasons.
PAYMENT_RULES = (
    Rule("dq_valid_amount", "amount_usd > 0"),
    Rule("dq_valid_amount_ceiling", "amount_usd < 50000"),
    Rule("dq_no_null_txn_id", "transaction_id IS NOT NULL"),
    Rule("dq_no_null_user", "user_id IS NOT NULL"),
    Rule("dq_valid_status", f"status IN {STATUSES}"),
    Rule("dq_valid_timestamp", "txn_timestamp IS NOT NULL"),
    Rule("dq_valid_currency", f"currency IN {CURRENCIES}"),
)

# Maps each field rule kind to (name of the attribute holding its parameter, predicate).
_RULE_KINDS = {
    "not_null": (None, lambda value, _: value.isNotNull()),
    "one_of": ("allowed", lambda value, allowed: value.isin(allowed)),
    "max_length": ("threshold", lambda value, limit: F.length(value) <= limit),
    "greater_than": ("threshold", lambda value, limit: parse_amount(value) > limit),
    "less_than": ("threshold", lambda value, limit: parse_amount(value) < limit),
}

_POLICY_TAG = "policy"


class PolicyError(ValueError):
    """Raised when a policy is invalid or differs from the one used to build the tables."""


@dataclass(frozen=True)
class FieldRule:
    """A check on one sender field's raw value, maintained by analysts as a row in a rules table."""

    name: str
    field_name: str
    kind: str
    threshold: int | None = None
    allowed: list[str | None] | None = None

    @property
    def fault(self) -> str | None:
        """The error in the rule's definition, or None if the rule is valid."""
        if self.field_name not in SENDER_FIELDS:
            return f"unknown field {self.field_name!r}"
        if self.kind not in _RULE_KINDS:
            return f"unknown kind {self.kind!r}"
        param_name, _ = _RULE_KINDS[self.kind]
        return (
            f"no {param_name}"
            if param_name and getattr(self, param_name) is None
            else None
        )

    @property
    def flag(self) -> str:
        """The flag column name. Free-text names that need sanitizing get a disambiguating hash."""
        sanitized_name = re.sub(r"[^a-z0-9_]", "_", self.name.lower())
        suffix = (
            ""
            if sanitized_name == self.name
            else f"_{zlib.crc32(self.name.encode()):08x}"
        )
        return f"check_{sanitized_name}{suffix}"

    def holds(self) -> Column:
        """Return the rule's condition, evaluated against the raw values in `RAW_COLUMN`."""
        param_name, predicate = _RULE_KINDS[self.kind]
        return predicate(
            F.col(RAW_COLUMN)[self.field_name], param_name and getattr(self, param_name)
        )


@dataclass(frozen=True)
class Policy:
    """Configuration for cleaning payments. With the defaults, no row is silently dropped.

    The two flags switch to plain SQL null semantics, for comparison with jobs written that way:
    `merge_null_ids` treats all rows with a null ID as duplicates of one payment, and with
    `undecided_fails` off, a row whose only issue is a null reaches neither silver nor quarantine.
    """

    rules: Sequence[Rule | FieldRule] = PAYMENT_RULES
    usd_rates: Mapping[str, Decimal] = field(default_factory=USD_RATES.copy)
    merge_null_ids: bool = False
    undecided_fails: bool = True

    @property
    def tags(self) -> Tags:
        """This policy, serialized as a table tag."""
        if any(
            isinstance(getattr(rule, "condition", ""), Column) for rule in self.rules
        ):
            raise PolicyError(
                "rules that are stored with a table need their condition as SQL text"
            )
        rates = {
            code: f"{Decimal(rate).normalize():f}"
            for code, rate in self.usd_rates.items()
        }
        return {
            _POLICY_TAG: json.dumps(
                {**asdict(self), "usd_rates": rates}, sort_keys=True
            )
        }


DEFAULT_POLICY = Policy()


def get_stored_policy(warehouse: Warehouse) -> Policy:
    """Return the policy used to build the silver table, or the default if none is stored."""
    config = json.loads(
        {**DEFAULT_POLICY.tags, **warehouse.table(SILVER).tags}[_POLICY_TAG]
    )
    rules = [
        (Rule if "condition" in rule else FieldRule)(**rule)
        for rule in config.pop("rules")
    ]
    rates = {code: Decimal(rate) for code, rate in config.pop("usd_rates").items()}
    return Policy(tuple(rules), rates, **config)


def resolve_update_policy(
    warehouse: Warehouse, requested_policy: Policy | None
) -> Policy:
    """Return the policy for an incremental update. Changing a stored policy requires a rebuild."""
    if requested_policy is None:
        return get_stored_policy(warehouse)
    if {**requested_policy.tags, **warehouse.table(SILVER).tags}[
        _POLICY_TAG
    ] != requested_policy.tags[_POLICY_TAG]:
        raise PolicyError(
            "the tables were built by another policy; build them anew to change it"
        )
    return requested_policy


def get_enabled_rules(registry_df: DataFrame) -> list[FieldRule]:
    """Return all enabled rules in the registry, sorted by name, and warn about invalid ones."""
    enabled_df = registry_df.filter("enabled").withColumnRenamed("rule_name", "name")
    rows = enabled_df.select(
        *(attribute.name for attribute in fields(FieldRule))
    ).collect()
    rules = sorted((FieldRule(*row) for row in rows), key=lambda rule: rule.name)
    for rule in rules:
        if rule.fault:
            log.warning("rule %s is not usable: %s", rule.name, rule.fault)
    return rules


def get_latest_rates(fx_rates_df: DataFrame) -> dict[str, Decimal]:
    """Return the latest positive rate for each non-USD currency, including corrections."""
    latest_rate = F.max(F.struct("rate_date", "published_at", "usd_rate"))["usd_rate"]
    valid_rates_df = fx_rates_df.filter("currency <> 'USD' AND usd_rate > 0")
    return dict(sorted(valid_rates_df.groupBy("currency").agg(latest_rate).collect()))


def build_custom_policy(
    extra_rules: Sequence[Rule | FieldRule] = (),
    usd_rates: Mapping[str, Decimal] = USD_RATES,
) -> Policy:
    """Build a policy from the default rules followed by `extra_rules`.

    The policy accepts USD and the currencies in `usd_rates`. Invalid field rules are skipped.
    """
    if invalid_rate_codes := sorted(
        code for code, rate in usd_rates.items() if not rate > 0
    ):
        raise PolicyError(f"rates must be above 0: {invalid_rate_codes}")
    *base_rules, currency_rule = PAYMENT_RULES
    foreign_codes = [code for code in CURRENCIES if code in usd_rates] + sorted(
        usd_rates
    )
    codes_sql = ", ".join(map(quoted, dict.fromkeys(["USD", *foreign_codes])))
    valid_extra_rules = [
        rule for rule in extra_rules if isinstance(rule, Rule) or not rule.fault
    ]
    return Policy(
        (
            *base_rules,
            Rule(currency_rule.name, f"currency IN ({codes_sql})"),
            *valid_extra_rules,
        ),
        usd_rates,
    )
