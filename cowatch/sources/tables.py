"""Typed Parquet tables: schema definitions, validated reads, and writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.times import to_utc
from cowatch.sources.folders import (
    is_complete,
    writer_with_success_marker,
    archive_previous_attempt,
)

ColumnTypes = Mapping[str, str]

USER_ITEM_SCHEMA = {"user_id": "bigint", "item_id": "bigint"}
TIMED_VIEWS_SCHEMA = {**USER_ITEM_SCHEMA, "viewed_at": "timestamp_ntz"}
INTERACTIONS_SCHEMA = {**TIMED_VIEWS_SCHEMA, "logged_on": "date"}
RATINGS_SCHEMA = {"seq": "bigint", **USER_ITEM_SCHEMA, "rating": "double"}
TIMED_RATINGS_SCHEMA = {**RATINGS_SCHEMA, "rated_at": "timestamp_ntz"}
MOVIES_SCHEMA = {"seq": "bigint", "item_id": "bigint", "title": "string"}
COUNTS_SCHEMA = {"row_item": "bigint", "col_item": "bigint", "n": "bigint"}
WEIGHTS_SCHEMA = {"row_item": "bigint", "col_item": "bigint", "weight": "double"}
SCORES_SCHEMA = {**USER_ITEM_SCHEMA, "score": "double"}
ERASURE_REQUESTS_SCHEMA = {"user_id": "bigint", "requested_on": "date"}
LINES_SCHEMA = {"line_no": "bigint", "line": "string"}

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "ratings": TIMED_RATINGS_SCHEMA,
    "histories": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "score_requests": USER_ITEM_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
    "stored_scores": SCORES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "history_lines": LINES_SCHEMA,
    "title_lines": LINES_SCHEMA,
    "stage_lines": {**LINES_SCHEMA, "stage": "string"},
}

# Maps each target type to the source types that can be cast to it losslessly.
_LOSSLESS_CASTS = {
    "bigint": {"int", "smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
    "string": {"binary"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(columns: ColumnTypes) -> str:
    """Return the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def empty_dataframe(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()]
        )
        .limit(0)
    )


def enforce_schema(
    df: DataFrame, columns: ColumnTypes, name: str = "input"
) -> DataFrame:
    """Select and cast the declared columns, or raise a SchemaError listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in columns.items()
        if actual_types.get(column) not in {dtype, *_LOSSLESS_CASTS.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    exprs = {
        column: (
            to_utc(F.col(column))
            if actual_types[column] == "timestamp"
            else F.col(column)
        )
        for column in columns
    }
    return df.select(
        [exprs[column].cast(dtype).alias(column) for column, dtype in columns.items()]
    )


def read_table(
    spark: SparkSession, path: str, columns: ColumnTypes, string_item_ids: bool = False
) -> DataFrame:
    """Read a Parquet table and enforce its schema. If `string_item_ids` is set, expect `item_id` to be a string."""
    return enforce_schema(
        spark.read.parquet(path),
        {**columns, "item_id": "string"} if string_item_ids else columns,
        path,
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    writer_with_success_marker(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write a table unless a previous attempt of the same job completed it, and read it back."""
    spark = df.sparkSession
    if is_complete(spark, path):
        return spark.read.schema(df.schema).parquet(path)
    archive_previous_attempt(spark, path)
    return write_table(df, path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_stage(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """Read the archived lines for the given stage."""
    return (
        load(spark, data_dir, "stage_lines")
        .filter(F.col("stage") == stage)
        .drop("stage")
    )
