"""Tests for sparse products in which the users in a cluster share one copy of each matrix column."""

import pytest
from pyspark.sql import functions as F

from cowatch.operators.products import SparseProduct
from cowatch.runtime import materialize
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tests.traffic import measure_shuffle_bytes, clustered_pairs, random_pairs


def test_column_sharing_reduces_shuffle_bytes(spark, request, configure):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 100)
    pairs = clustered_pairs(spark, 20_000, clusters=100, users=50, items=4)
    left = pairs.withColumn("value", F.lit(1.5))
    cells = (
        pairs.select("item_id")
        .distinct()
        .withColumn("column", F.explode(F.expr("sequence(1L, 200L)")))
    )
    right = materialize(
        cells.withColumn("value", F.sin(F.col("item_id") + F.col("column")))
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: SparseProduct(left, right, "item_id").cells()
    )
    request.getfixturevalue("in_circles")
    assert (
        measure_shuffle_bytes(
            spark, lambda: SparseProduct(left, right, "item_id").cells()
        )
        < baseline_bytes / 2
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_column_sharing_preserves_product(spark, request, kind):
    left = random_pairs(spark, 300, users=40, items=30).selectExpr(
        "user_id AS row", "item_id", "sin(user_id) AS value"
    )
    right = random_pairs(spark, 300, 25, 30).selectExpr(
        "item_id", f"{kind}(user_id) AS id", "cos(user_id) AS value"
    )
    addend = make_df(
        spark,
        "row bigint, id bigint, value double",
        [(1, 1, float("nan")), (2, 99, 0.0), (99, 1, 2.0)],
    )
    addend = addend.withColumn("id", F.col("id").cast(kind))
    expected = to_sorted_tuples(SparseProduct(left, right, "item_id").cells(addend))
    request.getfixturevalue("in_circles")
    request.getfixturevalue("everything_is_hot")
    assert_rows_equal(SparseProduct(left, right, "item_id").cells(addend), expected)
