"""Tests for shuffling matrices as packed runs of rows that share a key."""

from pyspark.sql import functions as F

from cowatch.operators import runs
from cowatch.operators.products import SparseProduct
from cowatch.runtime import materialize
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_packed_shuffle_preserves_rows_and_clusters_them_by_key(spark, monkeypatch):
    monkeypatch.setattr(runs, "ROWS_PER_WINDOW", 2)
    rows = [
        (key, value)
        for value in (None, 2.0, 2.0, -0.1, 1e300)
        for key in (2**63 - 1, -(2**63), 0, 5)
    ]
    actual = runs.in_runs(
        make_df(spark, "key bigint, value double", rows), "key", len(rows)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)
    assert (
        sum(
            previous.key != current.key for previous, current in zip(actual, actual[1:])
        )
        == 3
    )


def test_packed_shuffle_uses_few_bytes_per_cell(spark):
    cells = spark.range(200_000).selectExpr(
        "pmod(xxhash64(id), 5000) AS key", "1.0D AS n", "id div 200 AS row"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: runs.in_runs(cells, "key", 200_000))
        < 200_000 * 4
    )


def test_product_with_packed_runs_and_row_attributes_matches_plain_join(
    spark, request, monkeypatch
):
    monkeypatch.setattr(runs, "ROWS_PER_WINDOW", 7)
    left = random_pairs(spark, 500, 30, 30).selectExpr(
        "user_id AS row", "item_id", "sin(user_id) AS value"
    )
    right = random_pairs(spark, 700, 25, 30).selectExpr(
        "item_id", "user_id AS id", "cos(user_id) AS value"
    )
    row_attributes = materialize(
        spark.range(1, 30).select(
            F.col("id").alias("row"), F.sqrt("id").alias("detail")
        )
    )
    expected = to_sorted_tuples(
        SparseProduct(left, right, "item_id")
        .cells()
        .join(row_attributes, "row", "left")
    )
    assert_rows_equal(
        SparseProduct(left, right, "item_id", row_attributes, in_runs=True).cells(),
        expected,
    )
    request.getfixturevalue("in_circles")
    request.getfixturevalue("everything_is_hot")
    assert_rows_equal(
        SparseProduct(left, right, "item_id", row_attributes, in_runs=True).cells(),
        expected,
    )
