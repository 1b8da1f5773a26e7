"""A landing area archived as a table, with one row per line of each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import floor_divide
from paystrata.operators.skew import repartition_across_cores
from paystrata.sources.folders import Folder, new_scratch_path
from paystrata.sources.task_files import concat_chunks, write_chunk

LINES_PER_CHUNK = 200_000


def restore_files(
    lines_df: DataFrame, landing_dir: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines to their original files under `landing_dir`.

    Large files are sorted and encoded in parallel, in chunks of `piece_lines` lines, so the final
    task for each file only has to concatenate bytes. Each file is written atomically.
    """
    spark = lines_df.sparkSession
    folder = Folder(spark, landing_dir)
    folder.create()
    root = folder.root
    chunks_root = Folder(spark, new_scratch_path(spark, "pieces")).root
    chunks_df = (
        lines_df.select("file_path", "line_no", "line")
        .withColumn("piece", floor_divide(F.col("line_no"), piece_lines))
        .groupBy("file_path", "piece")
        .applyInArrow(
            lambda table: write_chunk(chunks_root, table),
            "file_path string, piece bigint",
        )
    )
    files_df = (
        repartition_across_cores(chunks_df, "file_path")
        .groupBy("file_path")
        .applyInArrow(
            lambda table: concat_chunks(chunks_root, root, table), "file_path string"
        )
    )
    files_df.write.format("noop").mode("append").save()


def get_file_arrival_times(lines_df: DataFrame) -> DataFrame:
    """Return each `file_path` with `arrived_at`, the latest `landed_at` among its lines."""
    return lines_df.groupBy("file_path").agg(F.max("landed_at").alias("arrived_at"))
