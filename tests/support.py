"""Shared test helpers for sample data, DuckDB, building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cowatch.sources.tables import to_ddl


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def make_arrow_table(
    schema: Mapping[str, str] | str, rows: Iterable[tuple]
) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(
    path: Path, schema: Mapping[str, str] | str, rows: Iterable[tuple]
) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_text_file(path: Path, *lines: str | bytes) -> str:
    """Write lines to a single text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(
            (line.encode() if isinstance(line, str) else line) + b"\n" for line in lines
        )
    )
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Return the lines of all part files in a directory, in file name order."""
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as a sorted list of tuples, converting nested arrays and structs to tuples as well."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(_to_nested_tuple, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    rel: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with relative tolerance `rel`."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row, rel
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over the same tables."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, expected)


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan of a query without running it."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return initial_plan(df).partition("== Initial Plan ==")[0]


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, str(value)) if value is None or value != value else (1, value)


def _approx_equal(actual, expected, rel: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _approx_equal(a, b, rel) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return False
