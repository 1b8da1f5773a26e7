"""Ingest landing files as they arrive, either into bronze or end to end into the marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.plans.bronze import create_bronze, load_files
from paystrata.plans.gold import create_marts, refresh_marts
from paystrata.plans.policy import Policy, resolve_update_policy
from paystrata.plans.silver import catch_up_silver, create_silver_tables
from paystrata.sources.landing import stream_data_files
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming.batches import MicroBatch, start_job
from paystrata.streaming.day_index import stored_days

FILES_PER_BATCH = 10_000


def stream_into_bronze(
    warehouse: Warehouse,
    landing: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new file's records to bronze exactly once.

    The stream lists files rather than records, because a file's header is needed to map its fields
    to columns. Each micro-batch then runs as a regular batch load that reads the records once.
    """
    create_bronze(warehouse)
    files = stream_data_files(warehouse.spark, landing, files_per_batch)

    def load_batch(batch: MicroBatch) -> None:
        load_files(warehouse, landing, _with_ingest_time(batch.rows, None))

    return start_job(warehouse, "bronze", files, load_batch, every)


def stream_into_marts(
    warehouse: Warehouse,
    landing: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    arrivals: DataFrame | None = None,
    policy: Policy | None = None,
) -> StreamingQuery:
    """Process each new file through bronze, silver and quarantine into both marts.

    Each layer tracks its progress through the upstream layer, so a restart completes any unfinished
    work. `arrivals` is an optional delivery log with `file_path` and `arrived_at`; its timestamps
    become the ingest times used to deduplicate payments. A batch reads only the day partitions
    that contain its payments, regardless of the size of the history.
    """
    policy = resolve_update_policy(warehouse, policy)
    create_bronze(warehouse)
    create_silver_tables(warehouse, policy)
    create_marts(warehouse)
    files = stream_data_files(warehouse.spark, landing, files_per_batch)

    def process_batch(batch: MicroBatch) -> None:
        load_files(warehouse, landing, _with_ingest_time(batch.rows, arrivals))
        catch_up_silver(warehouse, policy, locate=partial(stored_days, warehouse))
        refresh_marts(warehouse)

    return start_job(warehouse, "marts", files, process_batch, every)


def _with_ingest_time(files: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    if arrivals is None:
        return files.withColumn("_ingest_timestamp", F.current_timestamp())
    ingest_time = F.coalesce("arrived_at", F.current_timestamp()).alias(
        "_ingest_timestamp"
    )
    return files.join(arrivals, "file_path", "left").select(*files.columns, ingest_time)
