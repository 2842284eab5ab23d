"""Tests for data skew handling when one hot key holds a third of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from cowatch.models.likes import build_like_features
from cowatch.operators import (
    diversity,
    graph,
    hubs,
    joins,
    pruning,
    resident,
    scoring,
    user_lists,
)
from cowatch.operators.events import (
    get_latest_ratings,
    count_by_key,
    keep_latest_per_key,
)
from cowatch.operators.joins import JoinTiling, lookup_join, tiled_join
from cowatch.operators.ordering import (
    top_n_per_group,
    top_n_rows,
    with_row_number,
    with_row_number_per_group,
)
from cowatch.operators.scoring import Scorer
from cowatch.plans import histories, histories_sql, similarity, similarity_sql
from cowatch.runtime import materialize
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    final_plan,
    make_df,
    initial_plan,
    to_sorted_tuples,
)

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 6))
    return materialize(spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key))


def max_partition_share(df, weight):
    """Return the fraction of the total weight held by the heaviest partition."""
    loads = [
        load
        for _, load in to_sorted_tuples(
            df.groupBy(F.spark_partition_id()).agg(F.sum(weight))
        )
    ]
    return max(loads) / sum(loads)


def test_lookup_join_allows_aqe_skew_join_with_aggregated_table(rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert "skew=true" in final_plan(
        lookup_join(rows, count_by_key(rows, "key", "size"), "key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_on_composite_key_matches_plain_join(spark, how):
    df = make_df(
        spark,
        "name string, number bigint",
        [("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", None)],
    )
    lookup_df = make_df(
        spark,
        "name string, number int, found boolean",
        [("a", 1, True), (None, 1, True), ("c", 3, True)],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["name", "number"], how),
        df.join(lookup_df, ["name", "number"], how),
    )


def test_tiling_bounds_array_size_and_spreads_hot_key_across_partitions(rows):
    pieces = JoinTiling.of(
        rows, rows.withColumnRenamed("id", "partner"), "key"
    ).pieces()
    num_terms, max_array_size = pieces.agg(
        F.sum(F.size("partner")), F.max(F.size("partner"))
    ).first()
    assert num_terms == (NUM_ROWS // 3) ** 2 + NUM_ROWS // 6 * 4**2
    assert max_array_size < 2 * joins.TILE_SIDE
    assert max_partition_share(pieces, F.size("partner")) < 0.25


def test_tiled_join_matches_plain_join(spark, everything_is_hot):
    left = make_df(
        spark,
        "key bigint, a bigint",
        [(min(n, 40) if n else None, n) for n in range(60)] + [(40, 59)],
    )
    right = make_df(
        spark,
        "key bigint, b string, c double",
        [(min(n, 40), str(n), None) for n in range(20, 70)],
    )
    assert_rows_equal(
        tiled_join(left, right, "key").select("key", "a", "b", "c"),
        left.join(right, "key"),
    )


def test_resident_lookup_salts_hot_key_and_unpersists_on_exit(spark, rows, monkeypatch):
    monkeypatch.setattr(resident, "LEAST_ROWS_PER_TASK", 1)
    with resident.resident_lookup(rows, "key") as (partitioned, join):
        assert max_partition_share(partitioned, F.lit(1)) < 1 / 3
        assert join(rows.select("key").distinct()).count() == NUM_ROWS
    assert not partitioned.storageLevel.useMemory


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    assert (
        "WindowGroupLimit"
        in initial_plan(top_n_per_group(rows, ["key"], ["id"], 1)).partition(
            "Exchange"
        )[2]
    )


def test_row_numbering_spans_multiple_partitions(rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked = with_row_number(rows, [F.desc("id")], so_far=F.lit(2))
    assert max_partition_share(ranked, F.lit(1)) < 0.5
    assert_rows_equal(
        ranked.drop("key"),
        [(n, NUM_ROWS - n, 2 * (NUM_ROWS - n)) for n in range(NUM_ROWS)],
    )
    hot_key_df = with_row_number_per_group(rows, "key", ["id"]).filter("key = -1")
    assert_rows_equal(hot_key_df, [(n, -1, n // 3 + 1) for n in range(0, NUM_ROWS, 3)])


def test_top_n_rows_uses_global_sort_only_above_threshold(rows, monkeypatch):
    monkeypatch.setattr("cowatch.operators.ordering.MOST_MERGED_ROWS", 100)
    at_limit, over_limit = (
        top_n_rows(rows.select("id"), [F.desc("id")], k) for k in (100, 101)
    )
    assert "TakeOrdered" in initial_plan(
        at_limit
    ) and "TakeOrdered" not in initial_plan(over_limit)
    assert at_limit.dtypes == over_limit.dtypes
    for ranked, k in ((at_limit, 100), (over_limit, 101)):
        assert_rows_equal(ranked, [(NUM_ROWS - rank, rank) for rank in range(1, k + 1)])


def test_keeps_latest_row_per_key_even_with_null_value(spark):
    df = make_df(
        spark,
        "key bigint, seq bigint, value string",
        [(1, 2, None), (1, 1, "a"), (2, 5, "b"), (2, 5, "c")],
    )
    assert_rows_equal(
        keep_latest_per_key(df, ["key"], "seq"), [(1, 2, None), (2, 5, "c")]
    )


def test_small_tiled_join_output_is_not_broadcast(spark, rows):
    joined_df = tiled_join(rows.filter("key > 0"), rows.toDF("partner", "key"), "key")
    large_df = spark.range(10**9).withColumnRenamed("id", "partner")
    assert (
        "Broadcast"
        not in initial_plan(
            lookup_join(joined_df, large_df, "partner", "inner")
        ).partition("Generate")[0]
    )


def test_scoring_does_not_expand_hot_user_into_pairs(rows):
    ratings = rows.selectExpr(
        "key AS user_id", "id div 3 AS item_id", "id AS seq", "1.0D AS rating"
    )
    scorer = Scorer.of_ratings(get_latest_ratings(ratings))
    assert scorer.weights.count() == NUM_ROWS
    total = 2 * 4 + NUM_ROWS // 3
    assert_rows_equal(
        scorer.scores_of(ratings.filter("seq = 1")), [(0, 0, 2 * (2 * 2 + 1) / total)]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda ratings: build_like_features(ratings, ratings),
        lambda ratings: scoring.predict_ratings(ratings, ratings),
        lambda ratings: user_lists.rerank(ratings, ratings),
        lambda ratings: graph.detect_communities(ratings, steps=2),
        diversity.diversified,
    ],
    ids=["likes", "predictions", "reranking", "communities", "diversity"],
)
def test_hot_user_does_not_cause_quadratic_join_output(spark, monkeypatch, operator):
    num_items = 6_000
    original_pieces = JoinTiling.pieces
    term_counts = []

    def spy_pieces(tiling):
        array_col = tiling.right.drop(*tiling.keys).columns[0]
        term_counts.append(
            original_pieces(tiling)
            .agg(F.zeroifnull(F.sum(F.size(array_col))))
            .first()[0]
        )
        return original_pieces(tiling)

    monkeypatch.setattr(JoinTiling, "pieces", spy_pieces)
    monkeypatch.setattr(pruning, "LEAST_TERMS_TO_PRUNE", num_items**2 / 100)
    hot_user_df = spark.range(num_items).selectExpr(
        "-1L AS user_id", "id AS item_id", "greatest(100 - id, 1) AS n"
    )
    regular_users_df = spark.range(2 * num_items).selectExpr(
        "id div 4", f"id % {num_items}", "1L"
    )
    assert operator(
        materialize(
            hot_user_df.union(regular_users_df).withColumn("rating", F.lit(4.0))
        )
    ).collect()
    assert 0 < sum(term_counts) < num_items**2 / 10


def test_negative_rating_of_popular_item_does_not_pad_with_full_catalog(
    spark, tmp_path, monkeypatch
):
    num_items = 3_000
    num_users = 20
    padding_counts = []
    original_queue_heads = pruning.queue_heads
    views = [
        (item, viewed_item, None, None)
        for item in range(1, num_items)
        for viewed_item in ((item, 0) if item % 20 else (item,))
    ]
    entries = [(user_id, user_id, 0, -1.0) for user_id in range(num_users)]
    entries += [(100 + i, 0, i * 20, 1.0) for i in range(1, 60)]
    data_dir = odd_tables.write_data_dir(
        tmp_path, {"interactions": views, "histories": entries}
    )

    def spy_queue_heads(users, queue):
        padding_counts.append(original_queue_heads(users, queue).count())
        return original_queue_heads(users, queue)

    monkeypatch.setattr(pruning, "CHEAP_PADDING_ROWS", 10_000)
    monkeypatch.setattr(pruning, "queue_heads", spy_queue_heads)
    assert_matches_sql(
        histories.recommend_for_histories(spark, data_dir),
        histories_sql.RECOMMEND_FOR_HISTORIES,
        data_dir,
    )
    initial_padding, short_list_padding = padding_counts
    assert (
        initial_padding == num_users * pruning.FIRST_PADDING
        and short_list_padding <= num_items
    )


def test_neighbors_are_unchanged_when_hubs_exceed_bitmask_width(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hubs, "HUB_PARTNERS", 5)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    pairs = [
        (user, item)
        for user in range(100)
        for item in random.Random(user).sample(range(90), 15)
    ]
    tables = {
        "interactions": [(*pair, None, None) for pair in pairs],
        "ratings": [(seq, *pair, 3.0, None) for seq, pair in enumerate(pairs)],
    }
    data_dir = odd_tables.write_data_dir(tmp_path, tables)
    assert_matches_sql(
        similarity.similar_users(spark, data_dir),
        similarity_sql.SIMILAR_USERS,
        data_dir,
    )
    llr_neighbors = similarity.item_loglikelihood_neighbors(spark, data_dir)
    assert_matches_sql(
        llr_neighbors, similarity_sql.ITEM_LOGLIKELIHOOD_NEIGHBORS, data_dir
    )
