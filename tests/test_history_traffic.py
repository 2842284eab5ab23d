"""Shuffle volume of computing recommendations for many histories over a large log."""

from pyspark.sql import functions as F

from cowatch.operators import products, pruning
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.joins import JoinTiling
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize
from tests.support import initial_plan
from tests.traffic import measure_shuffle_bytes, random_pairs


def ratings_with_one_heavy_user(spark):
    """Build a scorer where each user rates one item with a 500-cell column and the first user dislikes 100 more."""
    weight_exprs = (
        "xxhash64(id) AS row_item",
        "id div 500 AS col_item",
        "1.0D AS weight",
        "2.0D AS divisor",
    )
    likes = spark.range(1_000).selectExpr(
        "id AS user_id", "id AS item_id", "1.0D AS rating"
    )
    profiles = likes.union(spark.range(1, 101).selectExpr("0L", "id", "-1.0D"))
    return Scorer(
        materialize(profiles),
        materialize(spark.range(500_000).selectExpr(*weight_exprs)),
        in_runs=True,
    )


def test_counting_shuffles_few_bytes_per_view(spark):
    views = random_pairs(spark, 100_000, users=10_000, items=100).withColumn(
        "n", F.lit(1)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: CountMatrix(views, divisors=True).weights)
        < views.count() * 20
    )


def test_hot_keys_are_tiled_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    skewed_df = materialize(spark.range(20_000).withColumn("key", F.col("id") % 4))
    tiling = JoinTiling.of(skewed_df, skewed_df.toDF("partner", "key"), "key")
    assert "_chunk" in tiling.keys and "hashpartitioning" not in initial_plan(
        tiling.right
    )


def test_wide_row_does_not_reshuffle_matrix(spark, monkeypatch):
    monkeypatch.setattr("cowatch.operators.joins.PROBED_SHARE", 1.0)
    scorer = ratings_with_one_heavy_user(spark)
    baseline_bytes = measure_shuffle_bytes(spark, scorer.scores)
    monkeypatch.setattr(products, "MOST_TERMS_PER_ROW", 10_000)
    assert measure_shuffle_bytes(spark, scorer.scores) < baseline_bytes * 1.4


def test_deeper_padding_does_not_reshuffle_matrix(spark, monkeypatch):
    monkeypatch.setattr(pruning, "CHEAP_PADDING_ROWS", 0)
    scorer = ratings_with_one_heavy_user(spark)
    users = spark.range(1_000)
    items = spark.range(2_000)
    baseline_bytes = measure_shuffle_bytes(spark, scorer.scores)
    padded_bytes = measure_shuffle_bytes(
        spark,
        lambda: pruning.top_k_with_zero_scores(
            scorer, users.toDF("user_id"), items.toDF("item_id")
        ),
    )
    assert padded_bytes < baseline_bytes * 1.3


def test_verifying_one_pruned_list_does_not_shuffle_matrix(spark, monkeypatch):
    monkeypatch.setattr(pruning, "LEAST_TERMS_TO_PRUNE", 0)
    monkeypatch.setattr(pruning, "MARGINS", (40,))
    monkeypatch.setattr("cowatch.operators.joins.PROBED_SHARE", 1.0)
    base_scorer = ratings_with_one_heavy_user(spark)
    hot_item_rating = spark.sql("SELECT -1L, -1L, 1.0D")
    hot_item_weights = spark.range(5_000).selectExpr("id", "-1L", "id", "2.0D")
    scorer = Scorer(
        base_scorer.profiles.union(hot_item_rating),
        base_scorer.weights.union(hot_item_weights),
        in_runs=True,
    )
    pruning_bytes = measure_shuffle_bytes(
        spark, lambda: pruning.prune_long_columns(scorer, 10, rounded=False)[0][0]
    )
    assert pruning_bytes < measure_shuffle_bytes(spark, base_scorer.scores) / 4
