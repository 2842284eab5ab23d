"""Ingest text files into typed tables, processing each file exactly once across runs.

The output directory contains the Parquet tables `table` and `quarantine`. Every line is written to one of them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.sources import layouts
from cowatch.sources.lines import (
    filter_invalid_lines,
    filter_valid_lines,
    require_valid_lines,
)
from cowatch.streaming.batches import AVAILABLE_NOW, TriggerConfig


def ingest_ratings(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new `user,item,rating` files from a directory to the output table and return the table."""
    parsed_df = _read_file_stream(spark, folder, layouts.parse_ratings, pace).drop(
        "field_count"
    )
    return _ingest(parsed_df, "ratings", output, strict, pace)


def ingest_log(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new whitespace-delimited log files from a directory to the output table and return the table."""
    return _ingest(
        _read_file_stream(spark, folder, layouts.parse_log, pace),
        "log",
        output,
        strict,
        pace,
    )


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    parse: Callable[[DataFrame], DataFrame],
    pace: TriggerConfig,
) -> DataFrame:
    raw_df = pace.reader(spark).text(folder)
    return parse(
        raw_df.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )
    )


def _ingest(
    parsed_df: DataFrame, source: str, output: str, strict: bool, pace: TriggerConfig
) -> DataFrame:
    valid_df = (
        require_valid_lines(parsed_df, source)
        if strict
        else filter_valid_lines(parsed_df)
    ).drop("file", "line")
    writers = [
        df.writeStream.format("parquet").options(
            path=f"{output}/{name}", checkpointLocation=f"{output}/progress/{name}"
        )
        for name, df in (
            ("table", valid_df),
            ("quarantine", filter_invalid_lines(parsed_df, source)),
        )
    ]
    pace.run(*writers)
    return parsed_df.sparkSession.read.schema(valid_df.schema).parquet(
        f"{output}/table"
    )
