"""Replay stored rows as a stream, to backfill a streaming job or test it on known data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.sources.folders import Folder, escape_glob_path, new_scratch_path

NUM_REPLAY_BATCHES = 3


class StreamReplay:
    """Split rows into batches by arrival time and feed them to a file stream one at a time.

    Batches cover equal time intervals, so rows with the same timestamp arrive together.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_column: str,
        num_batches: int = NUM_REPLAY_BATCHES,
    ):
        spark = rows.sparkSession
        self.waves = num_batches
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        source_folder = self._folder.below("arrived")
        source_folder.create()
        batched_df = assign_replay_batches(rows, arrival_column, num_batches)
        batched_df.write.parquet(self._folder.path("waiting"), partitionBy="wave")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(escape_glob_path(source_folder.root))

    def release(self, batch_index: int) -> None:
        """Move all of a batch's files into the stream's source directory in a single rename."""
        if self._folder.exists(f"waiting/wave={batch_index}"):
            self._folder.move(f"waiting/wave={batch_index}", f"arrived/{batch_index}")


def assign_replay_batches(
    rows: DataFrame, arrival_column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Add `wave`, a zero-based batch index, by bucketing arrival times into equal intervals."""
    arrival_secs = F.unix_seconds(arrival_column)
    min_secs, max_secs = rows.agg(
        F.zeroifnull(F.min(arrival_secs)), F.zeroifnull(F.max(arrival_secs))
    ).first()
    return rows.withColumn(
        "wave",
        F.floor((arrival_secs - min_secs) * num_batches / (max_secs - min_secs + 1)),
    )


def run_replay(
    start_query: Callable[..., StreamingQuery], *replays: StreamReplay
) -> None:
    """Release each batch in turn, then start a query on the streams and await its termination.

    The query must stop once it has caught up, so it resumes from its checkpoint for the next batch.
    """
    for batch_index in range(max(replay.waves for replay in replays)):
        for replay in replays:
            replay.release(batch_index)
        start_query(*(replay.stream for replay in replays)).awaitTermination()
