"""Parquet tables with a write-audit-publish commit protocol.

Spark writes each change to a new folder. The folder is read back to verify its row count, and a
commit log entry then lists the folders that make up the table. Until that entry exists, readers
see the previous snapshot, so a job can safely fail at any point and can read the table it is
overwriting. Data files are never modified or deleted. Each table supports one writer at a time; a
commit is rejected if another writer has committed first.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paystrata.schemas import Columns, ddl, require_columns
from paystrata.session import defaults, limit_listing_parallelism
from paystrata.sources import catalog
from paystrata.sources.folders import Folder, escape_glob_path, new_scratch_path

log = logging.getLogger(__name__)

Tags = Mapping[str, int | str]

_HISTORY_SCHEMA = {
    "version": "bigint",
    "written_at": "timestamp",
    "operation": "string",
    "rows_written": "bigint",
    "table_rows": "bigint",
}
# Placeholder column: a row count reads no values, but the scan needs a non-empty schema.
_ANY_COLUMN = "_any"
# Unlike the default timestamp type, TIMESTAMP_MICROS has statistics that enable data skipping.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    # A task usually covers few day partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    # Opening a file costs more than writing a few rows, so spread even small days across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}


class WriteVerificationError(RuntimeError):
    """The written files don't match the input data. The table is left unchanged."""


class MissingTableError(LookupError):
    """The table was never created or has been dropped."""


@dataclass(frozen=True)
class Commit:
    """A commit log entry describing a write and the resulting table snapshot.

    `folders` maps each data folder to its row count. If `day_column` is set, each folder holds rows
    for a single day. `tags` store job progress metadata, committed atomically with the data.
    """

    columns: Columns
    day_column: str | None = None
    folders: Mapping[str, int] = field(default_factory=dict)
    tags: Tags = field(default_factory=dict)
    version: int = 0
    written_at: str = ""
    operation: str = ""
    rows_written: int = 0
    table_rows: int = 0

    @property
    def days(self) -> list[str]:
        """The non-empty partitions of a day-partitioned table, as ISO date strings."""
        return _get_partition_days(self.folders)


class Warehouse:
    """A directory of tables. If `schema` is set, they are also exposed in SQL as `schema.table`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schema: str | None = None,
    ):
        """Open `location` (default: the schema's location), creating the schema if needed."""
        if not (location or schema):
            raise ValueError("a warehouse needs a location or a schema")
        folder = Folder(spark, location) if location else None
        if schema:
            catalog.create_schema(spark, schema, folder and folder.root)
        self.spark = spark
        self.schema = schema
        self.folder = folder or Folder(
            spark, spark.catalog.getDatabase(schema).locationUri
        )
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> "Table":
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self, name)
        return self._tables[name]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch space."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


class Table:
    """A warehouse table. All of its state is persisted, so any job can open it.

    Partitioned writes first rebalance the data by day, unless the caller passes `arranged=True`.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.name = name
        self._spark = warehouse.spark
        self._schema = warehouse.schema
        self._folder = warehouse.folder.below(name)
        self._last_seen: Commit | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has been created and not dropped since."""
        last_commit = self._last_write()
        return last_commit is not None and last_commit.operation != "drop"

    @property
    def current(self) -> Commit:
        """The commit currently visible to readers."""
        last_commit = self._last_write()
        if last_commit is None or last_commit.operation == "drop":
            raise MissingTableError(self._folder.root)
        return last_commit

    @property
    def tags(self) -> Tags:
        """The tags accumulated since the last overwrite; empty if the table doesn't exist."""
        last_commit = self._last_write()
        return last_commit.tags if last_commit else {}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `days`. Later writes don't affect it."""
        snapshot = self.current
        folders = [
            name
            for name in snapshot.folders
            if days is None or _parse_partition_day(name) in days
        ]
        return self._scan(snapshot.columns, folders)

    def written_since(self, version: int | None) -> DataFrame:
        """Return the current rows written after `version`, or all rows if it is None."""
        previous_folders = () if version is None else self._write_at(version).folders
        snapshot = self.current
        return self._scan(snapshot.columns, snapshot.folders.keys() - previous_folders)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if any of its rows were replaced."""
        replaced_folders = self._write_at(version).folders.keys() - self.current.folders
        return None if replaced_folders else self.written_since(version)

    def days_changed_since(self, version: int) -> list[str]:
        """Return the day partitions with rows inserted, deleted or updated after `version`."""
        return _get_partition_days(
            self._write_at(version).folders.keys() ^ self._by_day().folders.keys()
        )

    def history(self) -> DataFrame:
        """Return each commit's version, time, operation and row counts, even across overwrites."""
        history_path = escape_glob_path(self._folder.path("history"))
        return self._spark.read.schema(ddl(_HISTORY_SCHEMA)).json(
            history_path, pathGlobFilter="*.json"
        )

    def create(
        self, columns: Columns, day_column: str | None = None, tags: Tags | None = None
    ) -> "Table":
        """Create an empty table if it doesn't already exist."""
        if not self.exists:
            self._record(
                "create", replace(self._emptied(columns, day_column), tags=tags or {})
            )
        return self

    def overwrite(
        self,
        df: DataFrame,
        day_column: str | None = None,
        tags: Tags | None = None,
        *,
        arranged: bool = False,
    ) -> Commit:
        """Replace the data, schema and tags. Set `day_column` to allow per-partition overwrites."""
        base = self._emptied(dict(df.dtypes), day_column)
        return self._add("overwrite", base, df, tags, arranged)

    def overwrite_sifted(
        self,
        df: DataFrame,
        flag_column: str,
        columns: Columns,
        day_column: str,
        on_rejected: Callable[[DataFrame], object],
        tags: Tags | None = None,
    ) -> Commit:
        """Overwrite the table with the given `columns` of the rows where `flag_column` is true.

        All rows are computed and written in one pass, partitioned by the flag. Rows where it is
        false are passed to `on_rejected`; the others are committed only after that call returns.
        """
        base = self._emptied(columns, day_column)
        staging_folder = _new_write_folder_name()
        folder = _new_write_folder_name()
        df = df.withColumn(day_column, F.when(F.col(flag_column), F.col(day_column)))
        df = df.hint("rebalance", flag_column, day_column)
        expected_count = self._write(
            df, staging_folder, [flag_column, day_column], F.count_if(flag_column)
        )
        on_rejected(
            self._scan(
                dict(df.drop(flag_column).dtypes),
                self._existing(f"{staging_folder}/{flag_column}=false"),
            )
        )
        for accepted_folder in self._existing(f"{staging_folder}/{flag_column}=true"):
            self._folder.move(accepted_folder, folder)
        return self._commit(
            "overwrite", base, self._verify(folder, day_column, expected_count), tags
        )

    def append(
        self, df: DataFrame, tags: Tags | None = None, *, arranged: bool = False
    ) -> Commit:
        """Append `df`, which must have exactly the table's columns."""
        return self._add("append", self.current, df, tags, arranged)

    def replace_days(
        self,
        days: Collection[str],
        df: DataFrame,
        tags: Tags | None = None,
        *,
        arranged: bool = False,
    ) -> Commit:
        """Atomically drop the `days` partitions and add `df`. Other partitions aren't rewritten."""
        snapshot = self._by_day()
        retained_folders = {
            name: count
            for name, count in snapshot.folders.items()
            if _parse_partition_day(name) not in days
        }
        return self._add(
            "replace_days",
            replace(snapshot, folders=retained_folders),
            df,
            tags,
            arranged,
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df`, rewriting only the affected partitions."""
        snapshot = self.current
        join_keys = keys_df.columns
        target_df = self._scan(
            {**snapshot.columns, catalog.WRITE_ID: "string"}, snapshot.folders
        )
        partition_col = F.col(snapshot.day_column or catalog.WRITE_ID).cast("string")
        partitions_df = (
            target_df.join(keys_df, join_keys, "left_semi")
            .select(partition_col)
            .distinct()
        )
        if partitions := {name for (name,) in partitions_df.collect()}:
            retained_folders = {
                name: count
                for name, count in snapshot.folders.items()
                if _parse_partition_day(name) not in partitions
            }
            remaining_df = self.read(partitions).join(keys_df, join_keys, "left_anti")
            self._add(
                "remove",
                replace(snapshot, folders=retained_folders),
                remaining_df,
                None,
            )

    def compact(self) -> list[str]:
        """Compact partitions with small files from multiple writes, and return their days."""
        writes_per_day = Counter(map(_parse_partition_day, self._by_day().folders))
        fragmented_days = sorted(
            day for day, count in writes_per_day.items() if count > 1
        )
        if fragmented_days:
            self.replace_days(fragmented_days, self.read(fragmented_days))
        return fragmented_days

    def add_columns(self, columns: Columns) -> None:
        """Add missing columns without rewriting data. They read as null for existing rows."""
        snapshot = self.current
        if new_columns := {
            name: dtype
            for name, dtype in columns.items()
            if name not in snapshot.columns
        }:
            self._record(
                "add_columns",
                replace(snapshot, columns={**snapshot.columns, **new_columns}),
            )

    def drop(self) -> None:
        """Drop the table if it exists, retaining its history and data files."""
        if self.exists:
            self._record("drop", self._emptied(columns={}))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, for a retention job to delete."""
        referenced_folders = {name.split("/")[0] for name in self.current.folders}
        all_folders = self._folder.names(f"{catalog.WRITE_ID}=*")
        return [
            self._folder.path(name)
            for name in all_folders
            if name not in referenced_folders
        ]

    def publish(self) -> None:
        """Sync the catalog view with the latest commit. Called automatically on every write."""
        if self._schema is None:
            return
        name = f"{self._schema}.{self.name}"
        snapshot = self._last_write()
        if snapshot.operation == "drop":
            catalog.unregister_table(self._spark, name)
        else:
            root = self._folder.root
            catalog.publish_view(
                self._spark,
                name,
                snapshot.columns,
                snapshot.day_column,
                root,
                snapshot.folders,
            )

    def _add(
        self,
        operation: str,
        base: Commit,
        df: DataFrame,
        tags: Tags | None,
        arranged: bool = False,
    ) -> Commit:
        require_columns(df, base.columns, allow_extra=False)
        if base.day_column and not arranged:
            # Rebalancing writes few files for small days and splits skewed days across tasks.
            df = df.hint("rebalance", base.day_column)
        new_folders = self._store(df, base.day_column)
        if new_folders and self.exists and self.current.columns != base.columns:
            self._verify_new_schema(min(new_folders), base)
        return self._commit(operation, base, new_folders, tags)

    def _commit(
        self,
        operation: str,
        base: Commit,
        new_folders: Mapping[str, int],
        tags: Tags | None,
    ) -> Commit:
        snapshot = replace(
            base,
            folders={**base.folders, **new_folders},
            tags={**base.tags, **(tags or {})},
        )
        return self._record(operation, snapshot, rows_written=sum(new_folders.values()))

    def _store(self, df: DataFrame, day_column: str | None) -> dict[str, int]:
        """Write `df` under a new folder, verify it, and return the row count per folder."""
        folder = _new_write_folder_name()
        expected_count = self._write(
            df, folder, [day_column] if day_column else [], F.count("*")
        )
        return self._verify(folder, day_column, expected_count)

    def _write(
        self, df: DataFrame, folder: str, partition_by: list[str], count_expr: Column
    ) -> int:
        """Write `df` partitioned by `partition_by`, and return the observed `count_expr` value."""
        observation = Observation()
        writer = df.observe(observation, count_expr.alias("rows")).write
        with defaults(
            df.sparkSession,
            _PARTITIONED_WRITE_SETTINGS if partition_by else _WRITE_SETTINGS,
        ):
            writer.parquet(self._folder.path(folder), partitionBy=partition_by or None)
        return observation.get["rows"]

    def _verify(
        self, folder: str, day_column: str | None, expected_count: int
    ) -> dict[str, int]:
        """Verify the written row count and return counts per folder (per day if partitioned)."""
        if day_column:
            written_df = self._scan(
                {_ANY_COLUMN: "int", day_column: "string"}, self._existing(folder)
            )
            day_counts = dict(written_df.groupBy(day_column).count().collect())
            if None in day_counts:
                raise WriteVerificationError(
                    f"{self.name}: {day_counts[None]} rows have no {day_column}"
                )
            counts = {
                f"{folder}/{day_column}={day}": count
                for day, count in day_counts.items()
            }
        else:
            counts = {folder: self._scan({_ANY_COLUMN: "int"}, [folder]).count()}
        if (actual_count := sum(counts.values())) != expected_count:
            raise WriteVerificationError(
                f"{self.name}: wrote {expected_count} rows, found {actual_count}"
            )
        return {name: count for name, count in sorted(counts.items()) if count}

    def _existing(self, folder: str) -> list[str]:
        return [folder] if self._folder.exists(folder) else []

    def _verify_new_schema(self, folder: str, snapshot: Commit) -> None:
        """Check the file schema, since readers apply the table's and see missing columns as null."""
        actual = dict(
            self._spark.read.parquet(escape_glob_path(self._folder.path(folder))).dtypes
        )
        expected = {
            name: dtype
            for name, dtype in snapshot.columns.items()
            if name != snapshot.day_column
        }
        if actual != expected:
            raise WriteVerificationError(
                f"{self.name}: wrote the columns {expected}, found {actual}"
            )

    def _record(
        self, operation: str, snapshot: Commit, rows_written: int = 0
    ) -> Commit:
        """Commit and publish `snapshot` as the version after the one it was based on."""
        commit = replace(
            snapshot,
            version=snapshot.version + 1,
            written_at=datetime.now(timezone.utc).isoformat(),
            operation=operation,
            rows_written=rows_written,
            table_rows=sum(snapshot.folders.values()),
        )
        self._folder.write_text(
            _history_file(commit.version), json.dumps(asdict(commit))
        )
        self._last_seen = commit
        log.info(
            "%s: %s, %d of %d rows new",
            self.name,
            operation,
            rows_written,
            commit.table_rows,
        )
        self.publish()
        return commit

    def _scan(self, columns: Columns, folders: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema(ddl(columns))
        if folders:
            reader = reader.option("basePath", self._folder.root)
        paths = [escape_glob_path(self._folder.path(name)) for name in folders]
        with limit_listing_parallelism(self._spark):
            return reader.parquet(*paths).selectExpr(*(f"`{name}`" for name in columns))

    def _by_day(self) -> Commit:
        snapshot = self.current
        if not snapshot.day_column:
            raise ValueError(f"{self.name} is not split by day")
        return snapshot

    def _emptied(self, columns: Columns, day_column: str | None = None) -> Commit:
        last_commit = self._last_write()
        return Commit(
            columns, day_column, version=last_commit.version if last_commit else -1
        )

    def _write_at(self, version: int) -> Commit:
        return Commit(**json.loads(self._folder.read_text(_history_file(version))))

    def _last_write(self) -> Commit | None:
        """Return the latest commit. Entries are immutable, so the log is listed only if it grew."""
        next_version = self._last_seen.version + 1 if self._last_seen else 0
        if self._folder.exists(_history_file(next_version)):
            self._last_seen = self._write_at(self._folder.count("history/*.json") - 1)
        return self._last_seen


def _new_write_folder_name() -> str:
    return f"{catalog.WRITE_ID}=w{uuid.uuid4().hex}"


def _history_file(version: int) -> str:
    return f"history/{version:08d}.json"


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_partition_days(folders: Iterable[str]) -> list[str]:
    return sorted(set(map(_parse_partition_day, folders)))
