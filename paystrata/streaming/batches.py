"""Helpers for starting streaming jobs and writing each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.session import defaults
from paystrata.sources.warehouse import Table, Tags, Warehouse

# Warehouse subdirectory for streaming checkpoints.
STREAMS_DIR = "_streams"
IS_NEW = "_is_new"

# Store state on local disk instead of the heap, and checkpoint only its changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a streaming job. Spark may replay the last batch after a restart."""

    job: str
    number: int
    rows: DataFrame

    @property
    def tags(self) -> Tags:
        """The commit tags that mark this batch as written to a table."""
        return {self.job: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch's `tags` have not yet been committed to `table`."""
        return self.number > table.tags.get(self.job, -1)

    def discard(self) -> None:
        """Write the batch to the noop sink. Spark updates state only if the rows are evaluated."""
        self.rows.write.format("noop").mode("append").save()


def flag_new_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once per batch it appears in, with `IS_NEW` true in the first.

    Unlike `dropDuplicates`, an aggregation combines the rows of a hot key before the shuffle.
    """
    timestamped_df = stream.select(*keys, F.current_timestamp().alias("batch_time"))
    return timestamped_df.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias(IS_NEW)
    )


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a query that passes new and updated rows to `process_batch`.

    If `every` gives a trigger interval, such as "1 minute", the job runs indefinitely. Otherwise it
    processes all available data and stops. The checkpoint is stored in the warehouse, alongside the
    tables it tracks.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation", warehouse.folder.path(f"{STREAMS_DIR}/{job_name}")
        )
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(job_name, batch_id, batch_df)
            )
        )
        .trigger(**trigger)
    )
    with defaults(stream.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}):
        return writer.start()
