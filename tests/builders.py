"""Builders for small test tables. All IDs, names and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata import schemas

HEADER = ",".join(schemas.SENDER_FIELDS)


def at(text: str, seconds: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add an optional offset in seconds."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def delivery(transaction_id: str | None, **overrides: object) -> dict:
    """Build a bronze row that passes every data quality rule unless `overrides` invalidate it."""
    return {
        "transaction_id": transaction_id,
        "user_id": "u1",
        "merchant_name": "Corner Shop",
        "merchant_category": "groceries",
        "amount": "10.00",
        "currency": "USD",
        "card_type": "credit",
        "country": "US",
        "is_online": "True",
        "timestamp": "2025-04-01 08:30:00",
        "status": "completed",
        "_ingest_timestamp": at("2025-04-02"),
        "_source_file": "a.csv",
        **overrides,
    }


def payment(transaction_id: str, usd: str | int = 10, **overrides: object) -> dict:
    """Build a silver row, deriving its date and hour from the transaction timestamp."""
    txn_timestamp = overrides.get("txn_timestamp", at("2025-03-03 12:00"))
    return {
        **delivery(transaction_id),
        "amount": Decimal(usd),
        "amount_usd": Decimal(usd),
        "is_online": True,
        "txn_timestamp": txn_timestamp,
        "txn_date": txn_timestamp.date(),
        "txn_hour": txn_timestamp.hour,
        "_ingest_timestamp": txn_timestamp + timedelta(hours=1),
        "_silver_timestamp": txn_timestamp + timedelta(hours=2),
        **overrides,
    }


def status_change(
    change_id: int, transaction_id: str | None, status: str | None, changed_at: datetime
) -> dict:
    """Build a status change row with no ingestion delay."""
    return dict(
        zip(
            schemas.STATUS_CHANGES,
            (change_id, transaction_id, status, changed_at, changed_at),
        )
    )


def record(transaction_id: str, **overrides: object) -> str:
    """Build a CSV line for a landing file, with fields in `HEADER` order."""
    row = delivery(transaction_id, **overrides)
    return ",".join(row[field] for field in schemas.SENDER_FIELDS)


def make_arrow_table(columns: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, ignoring keys that are not in it."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.ddl(columns)))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, columns: schemas.Columns, rows: Iterable) -> DataFrame:
    """Build a DataFrame from rows given as mappings or tuples."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(columns, records))


def make_bronze_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.BRONZE, rows)


def make_silver_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.SILVER, rows)


def make_status_changes_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.STATUS_CHANGES, rows)


def write_landing_files(landing_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write each file's lines under the landing directory and return the directory's path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(landing_dir)
