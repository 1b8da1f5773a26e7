"""Ingest landing files into the bronze table as raw strings with lineage columns.

A load has two steps. It registers its files, with their headers and validation results, in the
`landing_files` manifest; then it writes the accepted files' records to bronze. Both tables record
the load number, so after an interruption the next run detects and completes only the missing work.
"""

import logging
import reprlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.times import processing_time
from paystrata.operators.joins import sized
from paystrata.operators.reuse import materialize
from paystrata.plans.tables import BRONZE, LANDING_FILES
from paystrata.schemas import SchemaError
from paystrata.sources.landing import (
    SENDER_LAYOUT,
    CsvLayout,
    field_positions,
    list_data_files,
    read_records,
    with_headers,
)
from paystrata.sources.warehouse import Tags, Warehouse

log = logging.getLogger(__name__)

LOAD_NO = "load_no"
LINEAGE_COLUMNS = {
    "_ingest_timestamp": "timestamp",
    "_source_file": "string",
    LOAD_NO: "int",
}

_LAYOUT_TAG = "layout"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single load. Use `get_rejected_files` to list the files it rejected."""

    load_no: int
    files_loaded: int
    files_set_aside: int
    rows: int


def create_bronze(warehouse: Warehouse, layout: CsvLayout = SENDER_LAYOUT) -> None:
    """Create an empty bronze table if it does not exist."""
    warehouse.table(BRONZE).create(
        {**dict.fromkeys(layout.fields, "string"), **LINEAGE_COLUMNS}
    )


def reload_bronze(
    warehouse: Warehouse,
    landing_path: str,
    layout: CsvLayout = SENDER_LAYOUT,
    now: datetime | None = None,
    tags: Tags | None = None,
) -> LoadReport:
    """Overwrite bronze, including its schema, with the records of all landing files."""
    files_df = _list_landing_files(warehouse.spark, landing_path, now)
    _register_files(warehouse, landing_path, files_df, layout, replace=True)
    return _sync_bronze(warehouse, landing_path, layout, tags)


def load_new_files(
    warehouse: Warehouse,
    landing_path: str,
    layout: CsvLayout = SENDER_LAYOUT,
    now: datetime | None = None,
) -> LoadReport:
    """Append the records of landing files not yet in the manifest, from any subdirectory.

    If the previous load was interrupted, this run only completes it and picks up no new files.
    """
    _require_same_layout(warehouse, layout)
    if not _has_unfinished_load(warehouse):
        _register_files(
            warehouse,
            landing_path,
            _list_landing_files(warehouse.spark, landing_path, now),
            layout,
        )
    return _sync_bronze(warehouse, landing_path, layout)


def load_files(
    warehouse: Warehouse,
    landing_path: str,
    files_df: DataFrame,
    layout: CsvLayout = SENDER_LAYOUT,
) -> LoadReport:
    """Append the records of the files in `files_df` that are not yet in the manifest.

    `files_df` has the columns of `list_data_files` and an `_ingest_timestamp` for each file's rows.
    """
    _require_same_layout(warehouse, layout)
    if _has_unfinished_load(warehouse):
        _sync_bronze(warehouse, landing_path, layout)
    _register_files(warehouse, landing_path, files_df, layout)
    return _sync_bronze(warehouse, landing_path, layout)


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that failed header validation, along with their headers."""
    manifest_df = warehouse.table(LANDING_FILES).read()
    return manifest_df.filter(~F.col("accepted")).select("file_path", "header", LOAD_NO)


def read_landing(
    spark: SparkSession,
    landing_path: str,
    layout: CsvLayout = SENDER_LAYOUT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the rows a full load would produce, for callers that handle the write themselves."""
    manifest_df = materialize(
        _build_manifest_entries(
            _list_landing_files(spark, landing_path, now),
            landing_path,
            layout,
            load_no=1,
        )
    )
    records_df, _, _ = _read_manifest_files(manifest_df, landing_path, layout)
    return records_df.drop(LOAD_NO)


def _list_landing_files(
    spark: SparkSession, landing_path: str, now: datetime | None
) -> DataFrame:
    return list_data_files(spark, landing_path).withColumn(
        "_ingest_timestamp", processing_time(now)
    )


def _build_manifest_entries(
    files_df: DataFrame, landing_path: str, layout: CsvLayout, load_no: int
) -> DataFrame:
    manifest_columns = {
        "accepted": layout.accepts(F.col("header")),
        LOAD_NO: F.lit(load_no),
    }
    return with_headers(files_df, landing_path).withColumns(manifest_columns)


def _require_same_layout(warehouse: Warehouse, layout: CsvLayout) -> None:
    """Raise if the layout differs from that of earlier loads, before any files are registered."""
    if warehouse.table(LANDING_FILES).tags.get(_LAYOUT_TAG, repr(layout)) != repr(
        layout
    ):
        raise SchemaError(
            f"earlier files were not loaded under {layout}; reload bronze instead"
        )


def _has_unfinished_load(warehouse: Warehouse) -> bool:
    manifest_load_no = warehouse.table(LANDING_FILES).tags.get(LOAD_NO, 0)
    return manifest_load_no > warehouse.table(BRONZE).tags.get(LOAD_NO, 0)


def _register_files(
    warehouse: Warehouse,
    landing_path: str,
    files_df: DataFrame,
    layout: CsvLayout,
    replace: bool = False,
) -> None:
    """Start a new load by registering its files in the `landing_files` manifest."""
    manifest = warehouse.table(LANDING_FILES)
    load_no = manifest.tags.get(LOAD_NO, 0) + 1
    write = manifest.overwrite
    if manifest.exists and not replace:
        files_df = files_df.join(
            manifest.read().select("file_path"), "file_path", "left_anti"
        )
        write = manifest.append
    write(
        _build_manifest_entries(files_df, landing_path, layout, load_no),
        tags={LOAD_NO: load_no, _LAYOUT_TAG: repr(layout)},
    )


def _sync_bronze(
    warehouse: Warehouse, landing_path: str, layout: CsvLayout, tags: Tags | None = None
) -> LoadReport:
    """Sync bronze with the manifest, appending when possible and overwriting otherwise."""
    manifest = warehouse.table(LANDING_FILES)
    bronze = warehouse.table(BRONZE)
    load_no = manifest.tags[LOAD_NO]
    synced_load_no = (
        bronze.tags.get(LOAD_NO, 0) if manifest.current.operation == "append" else 0
    )
    pending_df = manifest.read().filter(F.col(LOAD_NO) > synced_load_no)
    records_df, loaded_count, rejected_count = _read_manifest_files(
        pending_df, landing_path, layout
    )
    write = bronze.append if synced_load_no else bronze.overwrite
    rows_written = write(
        records_df, tags={**(tags or {}), LOAD_NO: load_no}
    ).rows_written
    return LoadReport(load_no, loaded_count, rejected_count, rows_written)


def _read_manifest_files(
    manifest_df: DataFrame, landing_path: str, layout: CsvLayout
) -> tuple[DataFrame, int, int]:
    """Return the accepted files' records, the accepted file count and the rejected file count."""
    # Spark's readers need the file paths on the driver. Only this load's paths are collected.
    positions_col = F.when(
        F.col("accepted"), field_positions(F.col("header"), layout.fields)
    )
    files_df = manifest_df.select(
        "file_path", positions_col, F.unix_micros("_ingest_timestamp"), LOAD_NO
    )
    paths_by_positions = defaultdict(list)
    lineage_values = set()
    rejected_paths = []
    for path, positions, *lineage in files_df.collect():
        if positions is None:
            rejected_paths.append(path)
        else:
            paths_by_positions[tuple(positions)].append(path)
            lineage_values.add(tuple(lineage))
    if rejected_paths:
        log.warning(
            "%d files set aside for their header: %s",
            len(rejected_paths),
            reprlib.repr(rejected_paths),
        )
    records_df = read_records(
        manifest_df.sparkSession, landing_path, paths_by_positions, layout.fields
    )
    records_df = _with_lineage(records_df, manifest_df, lineage_values).select(
        *layout.fields, *LINEAGE_COLUMNS
    )
    return records_df, sum(map(len, paths_by_positions.values())), len(rejected_paths)


def _with_lineage(
    records_df: DataFrame, manifest_df: DataFrame, lineage_values: set[tuple]
) -> DataFrame:
    """Add the ingest timestamp and load number. These vary by file only with a delivery log."""
    if len(lineage_values) > 1:
        lineage_df = manifest_df.withColumnRenamed("file_path", "_source_file").select(
            *LINEAGE_COLUMNS
        )
        return records_df.join(sized(lineage_df), "_source_file")
    ingest_micros, load_no = min(lineage_values, default=(0, 0))
    return records_df.withColumns(
        {
            "_ingest_timestamp": F.timestamp_micros(F.lit(ingest_micros)),
            LOAD_NO: F.lit(load_no),
        }
    )
