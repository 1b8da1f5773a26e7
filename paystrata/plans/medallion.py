"""Build all layers from landing files and update them incrementally. Runs are resumable."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.plans.bronze import reload_bronze
from paystrata.plans.gold import build_kpi_mart, build_merchant_mart, refresh_marts
from paystrata.plans.policy import Policy, get_stored_policy
from paystrata.plans.silver import quarantine_schema, rebuild_silver, upsert_deliveries
from paystrata.plans.statuses import apply_notices
from paystrata.plans.tables import BRONZE, KPI_MART, LAYERS, MERCHANT_MART, SILVER
from paystrata.sources.warehouse import Tags, Warehouse

log = logging.getLogger(__name__)


def run_medallion(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    location: str | None = None,
    policy: Policy | None = None,
) -> Warehouse:
    """Build the five tables in `schema` from a landing directory, creating the schema if needed."""
    warehouse = Warehouse(spark, location, schema)
    build_layers(warehouse, landing_path, policy)
    return warehouse


def build_layers(
    warehouse: Warehouse,
    landing_path: str,
    policy: Policy | None = None,
    now: datetime | None = None,
) -> None:
    """Rebuild bronze, then silver and quarantine, then the marts, each from its persisted input.

    Every table is tagged with its build ID as part of the commit. If the previous build of this
    landing directory is incomplete, this run executes only the remaining stages. Otherwise, or if
    `policy` differs from the stored policy, it starts a new build.
    """
    is_new_policy = (
        policy is not None and policy.tags != get_stored_policy(warehouse).tags
    )
    if is_new_policy:
        # Fail fast on invalid rules, before bronze is overwritten.
        quarantine_schema(warehouse.spark, policy)
    tags, completed_tables = _plan_next_run(warehouse, landing_path, is_new_policy)
    for name in completed_tables:
        log.info("%s is finished already", name)
        warehouse.table(name).publish()
    if BRONZE not in completed_tables:
        reload_bronze(warehouse, landing_path, now=now, tags=tags)
    if SILVER not in completed_tables:
        rebuild_silver(warehouse, policy, now, tags)
    silver = warehouse.table(SILVER).read()
    if MERCHANT_MART not in completed_tables:
        build_merchant_mart(warehouse, silver, now, tags)
    build_kpi_mart(warehouse, silver, now, tags)


def update_layers(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    notices_df: DataFrame,
    now: datetime | None = None,
) -> None:
    """Merge new deliveries and status notices into silver, then refresh affected mart partitions.

    A notice applies whether it arrives before or after its payment, and redelivery never restores
    a voided payment. The update is idempotent, so an interrupted run can safely be retried.
    """
    upsert_deliveries(warehouse, deliveries_df, now=now)
    apply_notices(warehouse, notices_df)
    refresh_marts(warehouse, now)


def list_layer_tables(warehouse: Warehouse) -> DataFrame:
    """List the five tables, each with a recomputed row count and the run that wrote it."""
    summary_dfs = [
        table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(table.tags.get("run")).cast("int").alias("written_by_run"),
        )
        for table in map(warehouse.table, LAYERS)
    ]
    return reduce(DataFrame.union, summary_dfs)


def _plan_next_run(
    warehouse: Warehouse, landing_path: str, is_new_policy: bool
) -> tuple[Tags, list[str]]:
    """Return the tags for this run's writes and the completed tables it can reuse."""
    tags_by_table = {name: warehouse.table(name).tags for name in LAYERS}
    run_id = max(tags.get("run", 0) for tags in tags_by_table.values()) + 1
    build_id = tags_by_table[BRONZE].get("build")
    is_silver_complete, is_build_complete = (
        tags_by_table[name].get("build") == build_id for name in (SILVER, KPI_MART)
    )
    if (
        is_build_complete
        or (is_silver_complete and is_new_policy)
        or tags_by_table[BRONZE].get("landing") != landing_path
    ):
        build_id = run_id
    completed_tables = [
        name for name, tags in tags_by_table.items() if tags.get("build") == build_id
    ]
    return {"landing": landing_path, "build": build_id, "run": run_id}, completed_tables
