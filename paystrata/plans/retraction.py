"""Retract source files from every layer when they are found to be invalid after ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame

from paystrata.operators.joins import lookup_side
from paystrata.operators.merge import insert_missing
from paystrata.operators.reuse import cached
from paystrata.plans import gold, silver
from paystrata.plans.cleaning import flag_payments
from paystrata.plans.policy import get_stored_policy
from paystrata.plans.tables import BRONZE, SILVER
from paystrata.sources.warehouse import Warehouse

RETRACTED_ROWS = "bronze_withdrawn"

_FILE, _ID = "_source_file", "transaction_id"


def retract_files(
    warehouse: Warehouse, files: DataFrame, now: datetime | None = None
) -> None:
    """Roll back the ingestion of the files listed in the `_source_file` column, in all layers.

    Their rows move from bronze to `bronze_withdrawn`, and the deliveries they superseded are
    restored. Only the affected payments, days and loads are rewritten. Rows are deleted from bronze
    after silver is corrected, so an interrupted retraction can be completed by rerunning it.
    Rerunning a completed retraction is a no-op.
    """
    silver.catch_up_silver(warehouse, now=now)
    bronze_table = warehouse.table(BRONZE)
    retracted_files = lookup_side(files.select(_FILE).distinct())
    retracted_df = bronze_table.read().join(retracted_files, _FILE, "left_semi")
    if not retracted_df.isEmpty():
        archive_table = warehouse.table(RETRACTED_ROWS).create(
            bronze_table.current.columns
        )
        insert_missing(archive_table, retracted_df, [_FILE, "_ingest_timestamp"])
        _restore_superseded_rows(warehouse, retracted_files, now)
        bronze_table.remove(retracted_files)
        silver_table = warehouse.table(SILVER)
        silver_table.append(
            silver_table.read(days=[]), silver.bronze_watermark_tags(warehouse)
        )
    gold.refresh_marts(warehouse, now)


def _restore_superseded_rows(
    warehouse: Warehouse, retracted_files: DataFrame, now: datetime | None
) -> None:
    """Replace rows from the retracted files with each ID's latest delivery from any other file."""
    policy = get_stored_policy(warehouse)
    bronze_df = warehouse.table(BRONZE).read()
    stored_df = silver.read_stored_deliveries(warehouse)
    affected_ids = lookup_side(
        bronze_df.join(retracted_files, _FILE, "left_semi").select(_ID).distinct()
    )

    def get_remaining_deliveries(df: DataFrame) -> DataFrame:
        return df.join(affected_ids, _ID, "left_semi").join(
            retracted_files, _FILE, "left_anti"
        )

    with (
        cached(stored_df.join(retracted_files, _FILE, "left_semi")) as deletes_df,
        cached(get_remaining_deliveries(stored_df)) as retained_df,
        cached(
            flag_payments(get_remaining_deliveries(bronze_df), policy)
        ) as candidates_df,
    ):
        restored_dfs = silver.split_payments(
            silver.exclude_ids(candidates_df, retained_df), policy, now
        )
        silver.replace_deliveries(warehouse, deletes_df, *restored_dfs, tags=None)
