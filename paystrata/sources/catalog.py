"""Publish warehouse tables to SQL users through the session catalog.

Publishing uses a blue-green pair of external tables: the inactive one is recreated over the new
partitions, then a view with the table's name is switched to it atomically. Queries get partition
pruning, never see a partially registered table, and can't make writes that bypass its history.
"""

import json
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql_text import quoted
from paystrata.schemas import Columns, ddl

# The first partition column of every table. Identifies the write that added a row.
WRITE_ID = "write_id"

_DEPLOYMENT_SLOTS = ("blue", "green")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it doesn't exist. The name may be qualified as `catalog.schema`."""
    if not re.fullmatch(r"\w+(\.\w+)?", schema, re.ASCII):
        raise ValueError(f"not a plain schema name: {schema!r}")
    location_clause = f"LOCATION {quoted(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")


def publish_view(
    spark: SparkSession,
    name: str,
    columns: Columns,
    day_column: str | None,
    root: str,
    partition_dirs: Collection[str],
) -> None:
    """Create or update the view `name` to expose the given partition directories under `root`."""
    view_exists = spark.catalog.tableExists(name)
    view_ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0] if view_exists else ""
    inactive_table = next(
        f"{name}__{slot}"
        for slot in _DEPLOYMENT_SLOTS
        if f"{name}__{slot}" not in view_ddl
    )
    spark.sql(f"DROP TABLE IF EXISTS {inactive_table}")
    spark.sql(
        f"CREATE TABLE {inactive_table} ({ddl({**columns, WRITE_ID: 'string'})}) USING parquet "
        f"PARTITIONED BY ({', '.join(filter(None, [WRITE_ID, day_column]))}) "
        f"LOCATION {quoted(root)}"
    )
    if partition_dirs:
        spark.sql(
            f"ALTER TABLE {inactive_table} ADD {' '.join(map(_build_partition_spec, partition_dirs))}"
        )
    select_list = ", ".join(f"`{column}`" for column in columns)
    spark.sql(
        f"{'ALTER' if view_exists else 'CREATE'} VIEW {name} AS SELECT {select_list} FROM {inactive_table}"
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a published view and its backing tables. The tables are external, so files are kept."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    for slot in _DEPLOYMENT_SLOTS:
        spark.sql(f"DROP TABLE IF EXISTS {name}__{slot}")


def save_managed_table(
    df: DataFrame,
    name: str,
    table_format: str = "parquet",
    day_column: str | None = None,
) -> DataFrame:
    """Overwrite a managed table, including its schema and format, and read it back.

    The table directory then contains only these rows, so any tool can read it by name or by path.
    """
    schema, _, _ = name.rpartition(".")
    create_schema(df.sparkSession, schema)
    if day_column:
        df = df.hint("rebalance", day_column)
    df.write.saveAsTable(
        name, table_format, "overwrite", day_column, overwriteSchema=True
    )
    return df.sparkSession.table(name)


def get_format_and_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return a table's format (lowercased) and location, as reported by the catalog."""
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    return metadata["provider"].lower(), metadata["location"]


def _build_partition_spec(partition_dir: str) -> str:
    pairs = (segment.split("=") for segment in partition_dir.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {quoted(value)}' for column, value in pairs)})"
