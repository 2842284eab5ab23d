"""Seeded stratified sampling up to per-stratum quotas, without sorting a whole stratum in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize

SLOT_BITS = 12


def find_sampling_cutoffs(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash at which each stratum reaches its quota when its rows are sampled in hash order.

    `df` is a materialized (stratum, draw, size), where `draw` is a 64-bit sampling hash. `quotas` is
    (stratum, quota), and no quota may exceed its stratum's size. Returns (stratum, last_draw, gap) for
    each positive quota, where `gap` is the quota remaining after the rows before `last_draw`. Sizes are first
    summed into buckets by the leading hash bits, so only one bucket's rows per stratum need to be sorted.
    """
    bucketed = df.withColumn("slot", F.shiftright("draw", 64 - SLOT_BITS))
    cutoff_buckets = materialize(
        _find_cutoff_step(
            lookup_join(bucketed, quotas, "stratum", "inner"), "slot"
        ).drop("size")
    )
    cutoffs = _find_cutoff_step(
        lookup_join(bucketed, cutoff_buckets, ["stratum", "slot"], "inner"), "draw"
    )
    return cutoffs.select(
        "stratum", F.col("draw").alias("last_draw"), F.col("quota").alias("gap")
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Return the `order_col` value at which each stratum reaches its quota, with its size and the quota left before it."""
    totals = df.groupBy("stratum", "quota", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy(order_col)
    ) - F.col("size")
    remaining_quotas = totals.withColumn("quota", F.col("quota") - preceding_size)
    return remaining_quotas.filter(
        (F.col("quota") > 0) & (F.col("quota") <= F.col("size"))
    )
