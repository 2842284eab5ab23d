"""Step-by-step tests of both scoring methods against the hand-computed example."""

import pytest

from cowatch.operators import events, history_lists, history_score, matrix, scoring
from cowatch.sources.tables import (
    COUNTS_SCHEMA,
    USER_ITEM_SCHEMA,
    RATINGS_SCHEMA,
    WEIGHTS_SCHEMA,
)
from tests import example
from tests.support import assert_rows_equal, final_plan, make_df

HISTORY_SCHEMA = "item_id bigint, rating double"


def create_ratings_df(spark, *extra_rows):
    return make_df(
        spark,
        RATINGS_SCHEMA,
        [(seq, *row) for seq, row in enumerate([*example.RATINGS, *extra_rows])],
    )


@pytest.fixture
def catalog(spark):
    return make_df(spark, "item_id bigint, title string", [(30, "Gamma")])


def test_counts_totals_and_weights(spark):
    views = events.count_views(create_ratings_df(spark))
    counts = make_df(spark, COUNTS_SCHEMA, example.COUNTS)
    assert_rows_equal(matrix.build_cooccurrence(views), example.COUNTS)
    assert_rows_equal(
        matrix.build_profile_cooccurrence(
            events.build_user_profiles(create_ratings_df(spark))
        ),
        example.COUNTS,
    )
    for totals in (
        matrix.compute_row_totals(counts),
        matrix.compute_column_totals(counts),
        matrix.compute_item_normalizers(views),
    ):
        assert_rows_equal(totals, example.TOTALS.items())
    for weights in (
        matrix.normalize_columns(counts),
        matrix.compute_column_weights(views),
    ):
        assert_rows_equal(weights, example.WEIGHTS)


def test_user_scores_equal_sum_of_contributions(spark):
    ratings = events.get_latest_ratings(create_ratings_df(spark))
    contributions = scoring.compute_contributions(
        make_df(spark, WEIGHTS_SCHEMA, example.WEIGHTS), ratings
    )
    assert contributions.count() == 24
    assert_rows_equal(scoring.sum_contributions(contributions), example.SCORES)
    assert_rows_equal(scoring.Scorer.of_ratings(ratings).scores(), example.SCORES)


def test_duplicate_pair_counts_twice_but_only_latest_rating_is_scored(spark):
    scores = scoring.Scorer.of_ratings(
        events.get_latest_ratings(create_ratings_df(spark, (1, 10, 1)))
    ).scores()
    assert_rows_equal(
        scores.filter("user_id = 1"),
        [(1, 10, 121 / 72), (1, 20, 35 / 24), (1, 30, 35 / 72), (1, 40, 3 / 8)],
    )


RECOMMENDATIONS_BY_HISTORY = [
    ([(10, 5), (99, 4)], [(30, 5 / 3), (20, 10 / 7), (40, 0), (50, 0)]),
    ([(10, 5), (30, 0), (40, None)], [(20, 10 / 7), (50, 0)]),
    ([(10, -5)], [(40, 0), (50, 0), (20, -10 / 7), (30, -5 / 3)]),
    ([], [(item, 0) for item in example.ITEMS]),
    ([(item, 1) for item in example.ITEMS], []),
]


def add_ranks_and_titles(item_scores):
    return [
        (rank, item, score, "Gamma" if item == 30 else "")
        for rank, (item, score) in enumerate(item_scores, start=1)
    ]


@pytest.mark.parametrize(("history", "expected"), RECOMMENDATIONS_BY_HISTORY)
def test_recommendations_for_single_history(spark, catalog, history, expected):
    assert_rows_equal(
        history_lists.recommend(
            create_ratings_df(spark), make_df(spark, HISTORY_SCHEMA, history), catalog
        ),
        add_ranks_and_titles(expected),
    )


def test_batch_recommendations_match_single_history_results(spark, catalog):
    entries = [
        (user_id, *entry)
        for user_id, case in enumerate(RECOMMENDATIONS_BY_HISTORY)
        for entry in [*case[0], (None, 1)]
    ]
    histories = make_df(
        spark, RATINGS_SCHEMA, [(seq, *entry) for seq, entry in enumerate(entries)]
    )
    expected = [
        (user_id, *row)
        for user_id, (_, top_items) in enumerate(RECOMMENDATIONS_BY_HISTORY)
        for row in add_ranks_and_titles(top_items[:3])
    ]
    assert_rows_equal(
        history_lists.recommend_batch(
            create_ratings_df(spark), histories, catalog, k=3
        ),
        expected,
    )


def test_normalization_keeps_raw_score_when_total_is_below_one(spark):
    raw_scores = make_df(
        spark, "raw_score double, total double", [(3, 0), (3, 0.5), (3, 1), (3, 2)]
    )
    assert_rows_equal(
        history_score.normalize_rows(raw_scores),
        [(3, 0, 3), (3, 0.5, 3), (3, 1, 3), (3, 2, 1.5)],
    )


def test_single_history_plan_avoids_pair_expansion_python_udfs_and_global_sort(
    spark, catalog
):
    plan = final_plan(
        history_lists.recommend(
            create_ratings_df(spark), make_df(spark, HISTORY_SCHEMA, [(10, 5)]), catalog
        )
    )
    assert "TakeOrderedAndProject" in plan
    assert not any(
        node in plan
        for node in ("Generate", "Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_counts_are_exact_above_53_bits_and_only_weights_avoid_64_bit_overflow(spark):
    def make_views(n):
        return make_df(spark, {**USER_ITEM_SCHEMA, "n": "bigint"}, [(1, 7, n)])

    assert_rows_equal(
        matrix.build_cooccurrence(make_views(2**31 + 1)), [(7, 7, (2**31 + 1) ** 2)]
    )
    assert_rows_equal(matrix.compute_column_weights(make_views(2**40)), [(7, 7, 1.0)])
    with pytest.raises(Exception, match="overflow"):
        matrix.build_cooccurrence(make_views(2**40)).collect()
