"""Cache or materialize DataFrames for reuse, in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from paystrata.session import defaults
from paystrata.sources.folders import escape_glob_path, new_scratch_path

# Columnar compression costs more time than it saves for data that is read only a few times.
_TEMP_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    with defaults(rows.sparkSession, _TEMP_CACHE_CONF):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    This truncates lineage, freezes nondeterministic values, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
