"""Build all layers as managed catalog tables, in any file format the session supports.

Any tool can read these tables by name or by path. The trade-off is that they only have their
format's guarantees: with plain files, a table is unavailable during overwrites and has no history.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.operators.reuse import materialize
from paystrata.plans import gold
from paystrata.plans.bronze import read_landing
from paystrata.plans.cleaning import flag_payments
from paystrata.plans.policy import DEFAULT_POLICY, Policy
from paystrata.plans.silver import split_payments
from paystrata.sources.catalog import (
    create_schema,
    save_managed_table,
    get_format_and_location,
)
from paystrata.sources.folders import escape_glob_path

BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"
QUARANTINE_TABLE = "silver_quarantine"
MERCHANT_TABLE = "gold_merchant_agg"
KPI_TABLE = "gold_daily_kpis"

MANAGED_TABLES = (
    BRONZE_TABLE,
    SILVER_TABLE,
    QUARANTINE_TABLE,
    MERCHANT_TABLE,
    KPI_TABLE,
)


def build_managed_layers(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    table_format: str = "parquet",
    location: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    now: datetime | None = None,
) -> None:
    """Overwrite the five tables in `schema`, reading each upstream layer from the catalog.

    Creates the schema if it does not exist, at `location` if provided.
    """
    create_schema(spark, schema, location)

    def save_table(
        name: str, df: DataFrame, partition_column: str | None = None
    ) -> DataFrame:
        return save_managed_table(
            df, f"{schema}.{name}", table_format, partition_column
        )

    bronze = save_table(BRONZE_TABLE, read_landing(spark, landing_path, now=now))
    valid_df, quarantine_df = split_payments(
        materialize(flag_payments(bronze, policy)), policy, now
    )
    save_table(QUARANTINE_TABLE, quarantine_df)
    silver = save_table(SILVER_TABLE, valid_df, "txn_date")
    save_table(MERCHANT_TABLE, gold.with_update_time(gold.merchant_daily(silver), now))
    save_table(KPI_TABLE, gold.with_update_time(gold.daily_kpis(silver), now))


def list_managed_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Return each table's format and its row counts when read by name and by path."""

    def summarize_table(name: str) -> DataFrame:
        table_df = spark.table(f"{schema}.{name}")
        table_format, location = get_format_and_location(spark, f"{schema}.{name}")
        storage_df = spark.read.load(
            escape_glob_path(location),
            table_format,
            table_df.schema,
            recursiveFileLookup=True,
        )
        return table_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(table_format).alias("stored_format"),
            F.count("*").alias("row_count"),
        ).withColumn("folder_rows", storage_df.agg(F.count("*")).scalar())

    return reduce(DataFrame.union, map(summarize_table, MANAGED_TABLES))
