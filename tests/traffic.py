"""Helpers for tests that assert upper bounds on a job's shuffle bytes or rows read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.runtime import materialize


def random_pairs(
    spark: SparkSession, num_samples: int, users: int, items: int
) -> DataFrame:
    """Return a materialized DataFrame of distinct pseudo-random (user_id, item_id) pairs."""
    cardinalities = {"user_id": users, "item_id": items}
    id_cols = (
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(size)).alias(name)
        for name, size in cardinalities.items()
    )
    return materialize(spark.range(num_samples).select(*id_cols).distinct())


def clustered_pairs(
    spark: SparkSession, num_samples: int, clusters: int, users: int, items: int
) -> DataFrame:
    """Return `random_pairs` in clusters of `users` users and `items` items. IDs are hashed to hide cluster membership."""
    pairs = random_pairs(spark, num_samples, clusters * users, items)
    item_id = F.pmod(F.xxhash64(F.col("user_id") % clusters, "item_id"), F.lit(2**31))
    return materialize(
        pairs.select(F.pmod(F.xxhash64("user_id"), F.lit(2**31)), item_id).toDF(
            "user_id", "item_id"
        )
    )


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Run a job in a local session, evaluate any DataFrame it returns, and return the shuffle bytes written."""
    return _measure_metric_delta(spark, "shuffleBytesWritten", job)


def measure_rows_read(spark: SparkSession, job: Callable[[], DataFrame | None]) -> int:
    """Run a job in a local session, evaluate any DataFrame it returns, and return the number of rows read from files."""
    return _measure_metric_delta(spark, "recordsRead", job)


def _measure_metric_delta(
    spark: SparkSession, metric: str, job: Callable[[], DataFrame | None]
) -> int:
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(metric)
    initial_count = counter.getCount()
    if (df := job()) is not None:
        df.write.format("noop").mode("overwrite").save()
    assert counter.getCount() > initial_count
    return counter.getCount() - initial_count
