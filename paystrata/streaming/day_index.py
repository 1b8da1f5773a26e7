"""Index payment IDs by day partition to avoid scanning the full history.

A correction can move a payment to any day, so a merge must search every partition for its ID. This
index is a streaming aggregation that keeps each ID's days in an on-disk state store. Its input is
the rows written since the last run, plus one lookup row for each requested ID.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.plans.tables import QUARANTINE, SILVER
from paystrata.sources.folders import escape_glob_path
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming.batches import STREAMS_DIR, MicroBatch, start_job

_JOB_NAME = "payment_days"
_ID_COLUMN = "transaction_id"


def stored_days(warehouse: Warehouse, payments: DataFrame) -> set[str]:
    """Return the silver and quarantine days that contain, or once contained, an ID in `payments`.

    Indexing is idempotent, so an interrupted lookup is safe to retry.
    """
    feed_dir = warehouse.folder.below(f"{STREAMS_DIR}/{_JOB_NAME}_feed")
    request_id = feed_dir.count("drafts/*")
    completed_runs = feed_dir.count("versions/*.json")
    indexed_versions = (
        json.loads(feed_dir.read_text(f"versions/{completed_runs - 1}.json"))
        if completed_runs
        else {}
    )
    tables = [warehouse.table(name) for name in (SILVER, QUARANTINE)]

    lookup_df = payments.selectExpr(
        _ID_COLUMN, "date(NULL) AS day", f"{request_id} AS asked"
    )
    incremental_dfs = (
        table.written_since(indexed_versions.get(table.name)).select(
            _ID_COLUMN, table.current.day_column, F.lit(None)
        )
        for table in tables
    )
    feed_df = reduce(DataFrame.union, incremental_dfs, lookup_df).dropna(
        subset=_ID_COLUMN
    )
    feed_df.hint("rebalance").write.parquet(feed_dir.path(f"drafts/{request_id}/rows"))
    feed_dir.move(f"drafts/{request_id}/rows", f"rows/{request_id}")

    reader = warehouse.spark.readStream.schema(feed_df.schema).option(
        "recursiveFileLookup", True
    )
    grouped_by_id = reader.parquet(escape_glob_path(feed_dir.path("rows"))).groupBy(
        _ID_COLUMN
    )
    days: set[str] = set()

    def collect_matching_days(batch: MicroBatch) -> None:
        matched_df = batch.rows.filter(F.col("asked") == request_id)
        days_df = matched_df.select(
            F.explode(F.col("days").cast("array<string>"))
        ).distinct()
        days.update(day for (day,) in days_df.collect())

    index_df = grouped_by_id.agg(
        F.collect_set("day").alias("days"), F.max("asked").alias("asked")
    )
    start_job(
        warehouse, _JOB_NAME, index_df, collect_matching_days, large_state=True
    ).awaitTermination()
    current_versions = {table.name: table.current.version for table in tables}
    feed_dir.write_text(f"versions/{completed_runs}.json", json.dumps(current_versions))
    return days
