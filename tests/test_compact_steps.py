"""Tests for how large intermediate tables and deltas are stored."""

from pyspark.sql import functions as F

from cowatch.runtime import materialize, estimate_size_bytes


def test_large_intermediates_are_compressed_unless_they_would_fall_below_broadcast_threshold(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "256k")
    large_df = materialize(
        spark.range(1_000_000).select(
            F.pmod(F.xxhash64("id"), F.lit(50_000)).alias("id")
        )
    )
    assert (
        estimate_size_bytes(materialize(large_df.withColumn("n", F.lit(1.0))))
        < 4 * 1_000_000
    )
    assert (
        estimate_size_bytes(materialize(large_df.select(F.lit(1.0).alias("n"))))
        > 8 * 1_000_000
    )
