"""Tests for the optimizations that keep the five persisted stages small on large rating sets."""

import gzip

from pyspark.sql import functions as F
from cowatch.operators import circles, ranking, scoring
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tests.traffic import random_pairs


def test_contributions_are_contiguous_per_user(spark, in_circles):
    ratings = random_pairs(spark, 500, users=50, items=40).withColumn(
        "rating", F.lit(2.0)
    )
    weights = (
        random_pairs(spark, 500, 40, 40)
        .toDF("row_item", "col_item")
        .withColumn("weight", F.lit(0.5))
    )
    users = [
        row.user_id for row in scoring.compute_contributions(weights, ratings).collect()
    ]
    assert sum(previous != current for previous, current in zip(users, users[1:])) == 49


def test_clustered_join_spreads_skewed_id_across_partitions_without_losing_rows(
    spark, in_circles, everything_is_hot, monkeypatch
):
    monkeypatch.setattr(circles, "MOST_LINKS_PER_CIRCLE", 10)
    edges = [(0, key) for key in range(40)] + [
        (left_id, key) for left_id in range(1, 20) for key in (0, left_id % 3 + 1)
    ]
    left = make_df(
        spark, "own bigint, key bigint", [*edges, (1, 0), (None, 2), (3, None)]
    )
    right = make_df(
        spark, "key bigint, code string", [(max(n, 0), str(n)) for n in range(-20, 45)]
    )
    joined = circles.clustered_join(left, right, "key", "own", width=1)
    rows = to_sorted_tuples(joined.select("key", "own", "code", F.spark_partition_id()))
    assert_rows_equal([row[:3] for row in rows], left.join(right, "key"))
    assert (
        len({partition_id for _, left_id, _, partition_id in rows if left_id == 0}) > 1
    )


def test_only_top_k_unseen_scores_are_ranked(spark):
    rows = [
        (1, "a", 9.0, None),
        (1, "b", 1.0, 1),
        (1, "c", 1.0 + 1e-12, 2),
        (1, "d", 0.0, None),
        (2, "a", -1.0, 1),
    ]
    scores = make_df(
        spark, "user_id bigint, item_id string, score double", [row[:3] for row in rows]
    )
    seen = make_df(
        spark, "user_id bigint, item_id string", [(1, "a"), (1, "a"), (2, "z")]
    )
    assert_rows_equal(ranking.with_unseen_ranks(scores, seen, k=2), rows)
