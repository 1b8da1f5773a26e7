"""Read and write the landing area, a directory tree of sender-delivered CSV files with headers.

Spark's CSV reader applies one header to all files and skips lines of only tabs or control
characters. Senders reorder, add and drop columns, and every record must be accounted for, so this
module scans files as text and maps columns to fields using each file's own header, read up front.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.functions.csv_text import (
    CSV_DIALECT,
    parse_field_values,
    header_names,
    is_blank,
    is_data_file,
)
from paystrata.functions.parsing import parse_timestamp
from paystrata.operators.joins import lookup_side
from paystrata.operators.reuse import materialize
from paystrata.operators.skew import repartition_across_cores
from paystrata.schemas import RAW, SENDER_FIELDS, ddl
from paystrata.session import limit_listing_parallelism
from paystrata.sources.folders import Folder, escape_glob_path
from paystrata.sources.task_files import (
    add_first_lines,
    list_entry_names,
    list_files,
    number_lines,
)

# The zero-based column index of each field in a file, or -1 if the field is missing.
Positions = tuple[int, ...]

_RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
_LITERAL_PATH_OPTIONS = {
    # Disable glob expansion (as Spark's file streams do) and partition discovery.
    "__globPaths__": False,
    "recursiveFileLookup": True,
    # On mounted directories, the default filesystem can't open a file with a colon in its name.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class CsvLayout:
    """The fields to load and the rules for validating a CSV header.

    By default a header must contain exactly `fields`, in any order. If `required` is set, only
    those must be present; other missing fields are null and columns not in `fields` are dropped.
    """

    fields: tuple[str, ...] = SENDER_FIELDS
    required: tuple[str, ...] | None = None

    def accepts(self, header: Column) -> Column:
        """Return whether a header is valid for this layout."""
        if self.required is not None:
            return F.size(missing_header_fields(header, self.required)) == 0
        has_all_fields = F.size(missing_header_fields(header, self.fields)) == 0
        return has_all_fields & (F.size(header) == len(self.fields))


SENDER_LAYOUT = CsvLayout()


def missing_header_fields(header: Column, fields: Sequence[str]) -> Column:
    """Return the `fields` missing from a header, preserving their order."""
    return F.filter(F.lit(list(fields)), lambda field: ~F.array_contains(header, field))


def list_data_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each data file's `file_path`, relative to `landing_dir`, without opening any files."""
    root = Folder(spark, landing_dir).root
    reader = spark.read.format("binaryFile").options(**_RECURSIVE_CSV_OPTIONS)
    return _filter_data_files(reader.load(escape_glob_path(root)), root)


def stream_data_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of `list_data_files` that emits each file once, on arrival."""
    root = Folder(spark, landing_dir).root
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_RECURSIVE_CSV_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
    )
    return _filter_data_files(reader.load(escape_glob_path(root)), root)


def with_headers(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Add each file's `header` as an array of column names. Tasks read only the first line."""
    root = Folder(files_df.sparkSession, landing_dir).root
    schema = ddl({**dict(files_df.dtypes), "first_line": "string"})
    first_lines_df = repartition_across_cores(files_df, "file_path").mapInArrow(
        lambda batches: add_first_lines(root, batches), schema
    )
    return first_lines_df.withColumn("header", header_names(F.col("first_line"))).drop(
        "first_line"
    )


def field_positions(header: Column, fields: Sequence[str]) -> Column:
    """Return the zero-based index of each field's first occurrence in a header, or -1 if absent."""
    return F.transform(
        F.lit(list(fields)),
        lambda field: (F.array_position(header, field) - 1).cast("int"),
    )


def read_records(
    spark: SparkSession,
    landing_dir: str,
    files_by_positions: Mapping[Positions, Sequence[str]],
    fields: Sequence[str],
) -> DataFrame:
    """Read CSV records as string columns plus `_source_file`, without a shuffle.

    `files_by_positions` groups paths, relative to `landing_dir`, by the positions of `fields`. Each
    group is scanned once. Short records are padded with nulls and long ones are truncated.
    """
    folder = Folder(spark, landing_dir)

    def read_file_group(positions: Positions, file_paths: Sequence[str]) -> DataFrame:
        is_header = (F.col("split_start") == 0) & (F.col("place") == 1)
        lines_df = _with_line_numbers(_scan_lines(spark, folder, file_paths))
        values = parse_field_values(F.col("line"), max(0, *positions) + 1)
        parsed_df = lines_df.filter(~is_header & ~is_blank(F.col("line"))).withColumn(
            "values", values
        )
        field_exprs = (
            f"nullif(get(`values`, {position}), '')" for position in positions
        )
        return parsed_df.selectExpr(*field_exprs, "file_path").toDF(
            *fields, "_source_file"
        )

    file_groups = files_by_positions or {tuple(range(len(fields))): []}
    return reduce(
        DataFrame.union, map(read_file_group, file_groups, file_groups.values())
    )


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landing files as rows of `file_path`, `line_no`, `line` and `landed_at` for validation.

    Empty files and non-data files are not opened; each is represented by a single blank line.
    """
    folder = Folder(spark, landing_dir)
    root = folder.root
    root_entries_df = spark.createDataFrame(
        [(name,) for name in list_entry_names(root)], "name string"
    )
    listing_schema = "file_path string, size bigint, modified bigint"
    files_df = materialize(
        root_entries_df.mapInArrow(
            lambda batches: list_files(root, batches), listing_schema
        )
    )
    files_df = files_df.withColumn("landed_at", F.timestamp_micros("modified"))
    has_lines = is_data_file(F.col("file_path")) & (F.col("size") > 0)
    file_paths = [
        path for (path,) in files_df.filter(has_lines).select("file_path").collect()
    ]

    # Large files are read in multiple splits, so offset each split by the preceding line count.
    lines_df = _scan_lines(spark, folder, file_paths)
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    split_offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .count()
        .join(files_df, "file_path")
        .select(
            "file_path",
            "split_start",
            "landed_at",
            (running_count - F.col("count")).alias("before"),
        )
    )
    numbered_df = _with_line_numbers(lines_df).join(
        lookup_side(split_offsets_df), ["file_path", "split_start"]
    )
    data_lines_df = numbered_df.selectExpr(
        "file_path", "before + place AS line_no", "line", "landed_at"
    )
    placeholders_df = files_df.filter(~has_lines).selectExpr(
        "file_path", "1L", "''", "landed_at"
    )
    return data_lines_df.union(placeholders_df)


def export_batches(
    raw_df: DataFrame, landing_dir: str, records_per_file: int = 1_000_000
) -> list[str]:
    """Write raw payments as CSV to one `batch_<day>` directory per day and return the batch names.

    Payments without a parseable timestamp go to `batch_undated`. A single job writes all days to a
    hidden staging directory, then each is moved into place so readers never see a partial batch.
    Existing batches are replaced, and their old files are kept in the staging directory.
    """
    folder = Folder(raw_df.sparkSession, landing_dir)
    staging_dir = f"_export_{uuid.uuid4().hex}"
    raw_timestamp = F.col("timestamp")
    day = F.when(
        parse_timestamp(raw_timestamp).isNotNull(),
        F.substring_index(raw_timestamp, " ", 1),
    )
    (
        raw_df.select(*SENDER_FIELDS, day.otherwise("undated").alias("day"))
        .hint("rebalance", "day")
        .write.partitionBy("day")
        .options(
            **CSV_DIALECT,
            header=True,
            quoteAll=True,
            maxRecordsPerFile=records_per_file,
        )
        .csv(folder.path(staging_dir))
    )
    batches = []
    for partition in folder.names(f"{staging_dir}/day=*"):
        batch = partition.replace("day=", "batch_")
        if folder.exists(batch):
            folder.move(batch, f"{staging_dir}/replaced/{batch}")
        folder.move(f"{staging_dir}/{partition}", batch)
        batches.append(batch)
    return batches


def read_batches(
    spark: SparkSession, landing_dir: str, batches: Sequence[str]
) -> DataFrame:
    """Read exported batches and add a `batch` column. A header mismatch fails the read."""
    folder = Folder(spark, landing_dir)
    records_df = (
        spark.read.schema(ddl(RAW))
        .options(**CSV_DIALECT, header=True, enforceSchema=False)
        .csv([escape_glob_path(folder.path(batch)) for batch in batches])
    )
    batch = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    return records_df.select(batch.alias("batch"), *SENDER_FIELDS)


def _scan_lines(
    spark: SparkSession, folder: Folder, file_paths: Sequence[str]
) -> DataFrame:
    """Read each `line` of the given files with its `file_path` and its split's offset and ID."""
    with limit_listing_parallelism(spark):
        text_df = spark.read.options(**_LITERAL_PATH_OPTIONS).text(
            [folder.path(path) for path in file_paths]
        )
    return text_df.select(
        F.col("value").alias("line"),
        _relative_file_path(folder.root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.mapInArrow(
        number_lines, ddl({**dict(lines_df.dtypes), "place": "bigint"})
    )


def _filter_data_files(listing_df: DataFrame, root: str) -> DataFrame:
    files_df = listing_df.select(_relative_file_path(root).alias("file_path"))
    return files_df.filter(is_data_file(F.col("file_path")))


def _relative_file_path(root: str) -> Column:
    uri = F.col("_metadata.file_path")
    # Escape plus signs: they are literal in a file URI, but url_decode converts them to spaces.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.when(uri.contains("%"), decoded).otherwise(uri)
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))
