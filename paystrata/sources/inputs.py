"""Readers for input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from paystrata import schemas

INPUT_TABLES = {
    "landing_lines": schemas.LANDING_LINES,
    "bronze_txns": schemas.BRONZE,
    "bronze_partner_txns": schemas.BRONZE,
    "silver_txns": schemas.SILVER,
    "status_changes": schemas.STATUS_CHANGES,
    "amount_reviews": schemas.AMOUNT_REVIEWS,
    "merchants": schemas.MERCHANTS,
    "fx_rates": schemas.FX_RATES,
    "dq_rules": schemas.DQ_RULES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
