"""Ranks and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize

# Largest limit for which a single task merges the top rows of every partition.
MOST_MERGED_ROWS = 50_000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_n_rows(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Only a very large `k` requires a full sort."""
    if k > MOST_MERGED_ROWS:
        return (
            with_row_number(df, order_by, rank_col)
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int"))
        )
    row_number = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return df.orderBy(*order_by).limit(k).coalesce(1).withColumn(rank_col, row_number)


def with_row_number(
    df: DataFrame, order_by: SortOrder, rank_col: str = "rank", **running_totals: Column
) -> DataFrame:
    """Add a global row number, starting at 1. The sort order must have no ties.

    Each extra keyword argument adds a column of that name with the running total of its value, as a double.
    Rows are range-partitioned, numbered and summed within each partition, and then offset by the
    totals of the preceding partitions.
    """
    value_cols = {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in running_totals.items()
    }
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
                **value_cols,
            }
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        F.broadcast(_compute_range_offsets(partitioned, list(running_totals))), "_range"
    ).select(
        *df.columns,
        (F.col("_id") - F.col("_first_id") + F.col("_rows_before") + 1).alias(rank_col),
        *(
            (F.col(f"_{name}_before") + F.sum(name).over(running_window)).alias(name)
            for name in running_totals
        ),
    )


def _compute_range_offsets(partitioned: DataFrame, value_cols: list[str]) -> DataFrame:
    """Return one row per range partition: its first id, and the row count and sums of all preceding partitions."""
    summary = partitioned.groupBy("_range").agg(
        F.min("_id").alias("_first_id"),
        F.count("*").alias("_rows"),
        *(F.sum(c).alias(c) for c in value_cols),
    )
    totals = sorted(summary.collect())

    def exclusive_prefix_sum(column: str) -> list[float]:
        return list(accumulate((row[column] for row in totals), initial=0))[:-1]

    offsets = {
        "_range": pa.array([row["_range"] for row in totals], pa.int32()),
        "_first_id": pa.array([row["_first_id"] for row in totals], pa.int64()),
        "_rows_before": pa.array(exclusive_prefix_sum("_rows"), pa.int64()),
        **{
            f"_{name}_before": pa.array(exclusive_prefix_sum(name), pa.float64())
            for name in value_cols
        },
    }
    return partitioned.sparkSession.createDataFrame(pa.table(offsets))


def with_row_number_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Add a row number within each group, starting at 1. Unlike a window, this spreads a large group over many tasks."""
    numbered = with_row_number(df, [group_col, *order_by], "_place")
    group_starts = numbered.groupBy(group_col).agg(F.min("_place").alias("_start"))
    return lookup_join(numbered, group_starts, group_col).select(
        *df.columns, (F.col("_place") - F.col("_start") + 1).alias(rank_col)
    )
