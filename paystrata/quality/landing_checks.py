"""Validate landing files before ingestion.

The input has one row per line of each file, from an archive table or `read_lines` on a directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.csv_text import (
    field_count,
    header_names,
    is_blank,
    is_data_file,
)
from paystrata.operators.joins import lookup_side
from paystrata.sources.landing import SENDER_LAYOUT, CsvLayout, missing_header_fields


def count_records_per_file(lines: DataFrame) -> DataFrame:
    """Return each file's record count (non-blank lines after the header) and arrival time."""
    is_non_blank = ~is_blank(F.col("line"))
    header_is_non_blank = F.min_by(is_non_blank, "line_no")
    return lines.groupBy("file_path").agg(
        (F.count_if(is_non_blank) - header_is_non_blank.cast("int")).alias("records"),
        F.max("landed_at").alias("landed_at"),
    )


def batch_inventory(lines: DataFrame) -> DataFrame:
    """Count data files, ignored files, records and empty data files per top-level directory."""
    files = count_records_per_file(lines)
    path = F.col("file_path")
    records = F.col("records")
    is_data = is_data_file(path)
    batch = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    return files.groupBy(batch.alias("batch")).agg(
        F.count_if(is_data).alias("csv_files"),
        F.count_if(~is_data).alias("ignored_files"),
        F.sum(F.when(is_data, records).otherwise(0)).alias("records"),
        F.count_if(is_data & (records == 0)).alias("empty_files"),
        F.max("landed_at").alias("last_landed_at"),
    )


def classify_header(
    header: Column, fields: tuple[str, ...] = SENDER_LAYOUT.fields
) -> Column:
    """Classify a header as `exact`, `reordered` or `mismatch` against the expected fields."""
    return (
        F.when(header == F.lit(list(fields)), "exact")
        .when(CsvLayout(fields).accepts(header), "reordered")
        .otherwise("mismatch")
    )


def header_verdicts(
    lines: DataFrame, fields: tuple[str, ...] = SENDER_LAYOUT.fields
) -> DataFrame:
    """Classify each data file's header, listing missing fields and counting unknown ones."""
    header = F.col("header")
    return _extract_headers(lines).select(
        "file_path",
        classify_header(header, fields).alias("verdict"),
        F.array_join(missing_header_fields(header, fields), ",").alias(
            "missing_fields"
        ),
        F.size(F.filter(header, lambda name: ~name.isin(*fields))).alias(
            "unknown_fields"
        ),
    )


def malformed_records(
    lines: DataFrame, fields: tuple[str, ...] = SENDER_LAYOUT.fields
) -> DataFrame:
    """Find records in loadable files that would be padded or truncated, or have unclosed quotes."""
    loadable = (
        _extract_headers(lines)
        .filter(CsvLayout(fields).accepts(F.col("header")))
        .drop("header")
    )
    count = F.col("field_count")
    problem = (
        F.when(count.isNull(), "unclosed")
        .when(count < len(fields), "short")
        .otherwise("long")
    )
    return (
        lines.filter(~is_blank(F.col("line")))
        .withColumn("field_count", field_count(F.col("line")))
        .filter(~count.eqNullSafe(len(fields)))
        .join(lookup_side(loadable), "file_path")
        .filter(F.col("line_no") > F.col("header_line_no"))
        .select("file_path", "line_no", "line", "field_count", problem.alias("problem"))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_data_file(F.col("file_path")))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by("line", "line_no").alias("header"),
        )
        .withColumn("header", header_names(F.col("header")))
    )
