"""Tests for aggregating contributions and sorting the scores in a single shuffle."""

import pytest
from pyspark.sql import functions as F
from cowatch.operators import scoring, sorted_sums
from tests.support import assert_rows_equal, to_sorted_tuples


@pytest.mark.parametrize(
    "most, item", [(10_000, "id % 23 - 3"), (20, "concat(' é', id % 23)")]
)
def test_sums_are_fully_aggregated_and_sorted_lexicographically(
    spark, monkeypatch, configure, most, item
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    for name, value in {
        "MOST_ROWS_PER_TASK": most,
        "TERMS_PER_WINDOW": 70,
        "MOST_SUMS_PER_LIST": 3,
    }.items():
        monkeypatch.setattr(sorted_sums, name, value)
    user_expr = "if(id % 2 = 0, 1, id div 60 - 2) AS user_id"
    contributions = spark.range(1_000).selectExpr(
        user_expr, f"{item} AS item_id", "sin(id) AS contribution"
    )
    sums = to_sorted_tuples(
        scoring.sum_contributions(contributions).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_rows_equal(
        [row[:3] for row in sums],
        contributions.groupBy("user_id", "item_id").sum("contribution"),
    )
    assert (
        len({partition_id for user_id, *_, partition_id in sums if user_id == 1}) > 1
    ) == (most == 20)
    keys = [
        f"{row.user_id},{row.item_id}".encode()
        for row in scoring.sum_contributions(contributions).collect()
    ]
    assert keys == sorted(keys)
