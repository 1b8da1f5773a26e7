"""Validate and load a landing folder, and reconcile each file's record counts across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.csv_text import is_data_file
from paystrata.plans.bronze import reload_bronze
from paystrata.plans.policy import Policy
from paystrata.plans.silver import rebuild_silver
from paystrata.plans.tables import BRONZE, LANDING_FILES, QUARANTINE, SILVER
from paystrata.quality.landing_checks import (
    classify_header,
    malformed_records,
    count_records_per_file,
)
from paystrata.sources.landing import read_lines
from paystrata.sources.warehouse import Warehouse

REJECTED_RECORDS = "rejected_records"


def audit_load(
    warehouse: Warehouse, landing_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Rebuild bronze, silver and quarantine from a landing folder and return counts per file.

    Malformed records are padded or truncated on load, and also written to `rejected_records` with
    their raw text and line number. For a loaded file, `records` equals `bronze_rows`, which is the
    sum of `silver_rows`, `quarantine_rows` and `dropped_copies`.
    """
    lines = read_lines(warehouse.spark, landing_dir)
    warehouse.table(REJECTED_RECORDS).overwrite(
        malformed_records(lines).hint("rebalance")
    )
    reload_bronze(warehouse, landing_dir)
    rebuild_silver(warehouse, policy)

    is_data = is_data_file(F.col("file_path"))
    headers = warehouse.table(LANDING_FILES).read().select("file_path", "header")
    file_stats = count_records_per_file(lines).join(headers, "file_path", "left")
    file_stats = file_stats.select(
        "file_path",
        F.when(is_data, classify_header(F.col("header")))
        .otherwise("ignored")
        .alias("verdict"),
        F.when(is_data, F.col("records")).otherwise(0).alias("records"),
    )
    metric_sources = {
        "malformed_records": (REJECTED_RECORDS, "file_path"),
        "bronze_rows": (BRONZE, "_source_file"),
        "silver_rows": (SILVER, "_source_file"),
        "quarantine_rows": (QUARANTINE, "_source_file"),
    }
    for metric, (table, file_col) in metric_sources.items():
        counts = (
            warehouse.table(table)
            .read()
            .groupBy(file_col)
            .count()
            .toDF("file_path", metric)
        )
        file_stats = file_stats.join(counts, "file_path", "left")
    duplicate_count = (
        F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantine_rows")
    )
    return file_stats.fillna(0).withColumn("dropped_copies", duplicate_count)
