"""Runs queries in a session of their own, where writing tasks fail after their work and are run again."""

import multiprocessing
from collections.abc import Callable, Sequence
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cowatch.runtime import FAST_PLANNING_CONF, materialize
from tests.support import assert_rows_equal, to_sorted_tuples

Query = Callable[[SparkSession, str], DataFrame]


def assert_survives_task_failures(queries: Sequence[Query], data_dir: str) -> None:
    """Check that each query gives the same rows when the first attempt of every writing task is lost."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process:
        process.submit(_compare_runs, queries, data_dir).result()


def _compare_runs(queries: Sequence[Query], data_dir: str) -> None:
    quiet = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    retrying = SparkSession.builder.master("local[4,2]").config(
        "spark.sql.shuffle.partitions", "4"
    )
    with retrying.config(map=FAST_PLANNING_CONF | quiet).getOrCreate() as spark:
        retries = spark.sparkContext.accumulator(0)

        def lose_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this attempt is lost")
            retries.add(1)

        def unreliable_writer(rows: DataFrame) -> DataFrameWriter:
            return DataFrameWriter(rows.mapInArrow(lose_first_attempt, rows.schema))

        for query in queries:
            undisturbed, retries_before = query(spark, data_dir), retries.value
            expected = to_sorted_tuples(undisturbed)
            with patch.object(type(undisturbed), "write", property(unreliable_writer)):
                assert_rows_equal(materialize(query(spark, data_dir)), expected)
            assert expected and retries.value > retries_before + 1, query.__name__
