"""Compare DataFrames with each other and with DuckDB query results."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.sources.inputs import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    utc_cols = {
        name: F.convert_timezone(None, F.lit("UTC"), name) for name in timestamp_cols
    }
    return sort_rows(map(tuple, df.withColumns(utc_cols).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Floats only break ties, since their last bits may differ."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 11 significant digits."""
    unexpected = sort_rows((Counter(actual) - Counter(expected)).elements())
    missing = sort_rows((Counter(expected) - Counter(actual)).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, lacking: {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert all(map(_is_close, left, right)), f"{left} is not {right}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right
