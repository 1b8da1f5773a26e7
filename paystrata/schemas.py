"""Schema definitions and schema validation for the payment tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(18,4)"

# The fields of a payment record, in the order in which senders declare them.
SENDER_FIELDS = (
    "transaction_id",
    "user_id",
    "merchant_name",
    "merchant_category",
    "amount",
    "currency",
    "card_type",
    "country",
    "is_online",
    "timestamp",
    "status",
)

# Allowed statuses and currencies for a valid payment.
STATUSES = ("completed", "pending", "failed")
CURRENCIES = ("USD", "EUR", "GBP", "CAD")

RAW: Columns = dict.fromkeys(SENDER_FIELDS, "string")

BRONZE: Columns = {**RAW, "_ingest_timestamp": "timestamp", "_source_file": "string"}

SILVER: Columns = {
    "transaction_id": "string",
    "user_id": "string",
    "merchant_name": "string",
    "merchant_category": "string",
    "amount": MONEY_TYPE,
    "currency": "string",
    "card_type": "string",
    "country": "string",
    "is_online": "boolean",
    "status": "string",
    "_ingest_timestamp": "timestamp",
    "_source_file": "string",
    "txn_timestamp": "timestamp",
    "txn_date": "date",
    "txn_hour": "int",
    "amount_usd": MONEY_TYPE,
    "_silver_timestamp": "timestamp",
}

# Columns of a typed payment: the silver schema without its processing timestamp.
PAYMENT_COLUMNS = tuple(name for name in SILVER if name != "_silver_timestamp")

LANDING_LINES: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line": "string",
    "landed_at": "timestamp",
}

STATUS_CHANGES: Columns = {
    "change_id": "bigint",
    "transaction_id": "string",
    "new_status": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
}

AMOUNT_REVIEWS: Columns = {
    "review_id": "bigint",
    "transaction_id": "string",
    "is_inflated": "boolean",
    "reviewed_at": "timestamp",
}

MERCHANTS: Columns = {
    "merchant_id": "bigint",
    "merchant_name": "string",
    "merchant_category": "string",
    "parent_id": "bigint",
}

FX_RATES: Columns = {
    "currency": "string",
    "rate_date": "date",
    "usd_rate": "decimal(12,6)",
    "published_at": "timestamp",
}

DQ_RULES: Columns = {
    "rule_name": "string",
    "field_name": "string",
    "kind": "string",
    "threshold": "bigint",
    "allowed": "array<string>",
    "enabled": "boolean",
}


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the expected schema."""


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and SQL statements."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(
    df: DataFrame, expected: Columns, *, allow_extra: bool = True
) -> None:
    """Validate `df` against the expected schema, raising a `SchemaError` listing all mismatches."""
    actual = dict(df.dtypes)
    errors = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if not allow_extra:
        errors += [f"{name} is not expected" for name in actual if name not in expected]
    if errors:
        raise SchemaError("; ".join(errors))
