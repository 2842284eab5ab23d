"""Tests for the co-occurrence matrix computed from per-user view lists."""

import random
from collections import Counter

import pytest

from cowatch.operators import heavy_users, joins, pair_blocks, pair_counts
from cowatch.operators.heavy_users import CountMatrix
from cowatch.runtime import materialize
from tests.support import assert_rows_equal, make_df

VIEWS_SCHEMA = "user_id bigint, item_id bigint, n bigint"
ITEMS = [-(2**63), 2**63 - 1, *range(1, 30)]
VIEW_COUNTS_BY_USER = {
    user: {0: 1}
    | dict.fromkeys(random.Random(user).sample(ITEMS, user % 7), user % 3 + 1)
    for user in range(90)
}


def create_views_df(spark, views_by_user):
    return materialize(
        make_df(
            spark,
            VIEWS_SCHEMA,
            [
                (user, *view)
                for user in views_by_user
                for view in views_by_user[user].items()
            ],
        )
    )


def expected_pair_counts(views_by_user):
    cells, totals = Counter(), Counter()
    for views in views_by_user.values():
        cells.update(
            {
                (row, column): views[row] * views[column]
                for row in views
                for column in views
            }
        )
        totals.update({row: views[row] * sum(views.values()) for row in views})
    return cells, totals


def test_counts_are_exact_with_small_buckets_and_wide_items(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "TERMS_PER_BUCKET", 100)
    monkeypatch.setattr(pair_counts, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(pair_counts, "MANY_TERMS_PER_VIEW", 1)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(pair_blocks, "VIEWS_PER_WINDOW", 50)
    monkeypatch.setattr(pair_blocks, "TERMS_AT_ONCE", 20)
    views_by_user = VIEW_COUNTS_BY_USER | {-1: {0: 2**25, 1: 3}}
    requested_items = [0, 999, *ITEMS[:-4]]
    cells, totals = expected_pair_counts(views_by_user)
    counts = CountMatrix(
        create_views_df(spark, views_by_user),
        make_df(spark, "item_id bigint", zip(requested_items * 2)),
        divisors=True,
    )
    expected = [
        (row, column, n, totals[row])
        for (row, column), n in cells.items()
        if column in requested_items
    ]
    assert_rows_equal(counts.weights, expected, rel=0)


def test_hot_item_is_split_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "TERMS_PER_BUCKET", 400)
    monkeypatch.setattr(pair_counts, "PROBED_SHARE", 1.0)
    views = create_views_df(spark, {user: {0: 1, user: 1} for user in range(1, 201)})
    assert pair_counts._estimate_wide_item_splits(
        pair_counts.collect_view_lists(views)
    ) == {0: 4}


@pytest.mark.usefixtures("everything_is_hot")
def test_totals_include_heavy_users(spark):
    views_by_user = VIEW_COUNTS_BY_USER | {
        -1: dict.fromkeys(range(4 * heavy_users.LEAST_ITEMS), 2)
    }
    counts = CountMatrix(create_views_df(spark, views_by_user), divisors=True)
    assert counts.has_heavy_users
    assert_rows_equal(
        counts.totals, expected_pair_counts(views_by_user)[1].items(), rel=0
    )
