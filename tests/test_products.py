"""Tests that compare the sparse matrix product and pruned top-k lists with dense matrix results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cowatch.operators import pruning
from cowatch.operators.products import SparseProduct
from cowatch.operators.row_sums import RowSumAggregator
from cowatch.operators.scoring import Scorer
from cowatch.sources.tables import USER_ITEM_SCHEMA, WEIGHTS_SCHEMA
from tests.support import make_arrow_table, assert_rows_equal, make_df

NAN = float("nan")
PIECE_SCHEMA = "row string, _factor double, column array<bigint>, value array<double>"

entries = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from([-1.0, 0.0, 1.0, 2.0, 3.5, NAN])),
    min_size=1,
)
pieces = st.lists(
    st.tuples(st.sampled_from("abcde"), st.sampled_from([-2.0, 1.0, 3.0]), entries)
)


def create_sparse_df(spark, schema, dense):
    return make_df(
        spark,
        schema,
        [(*map(int, index), dense[index]) for index in zip(*dense.nonzero())],
    )


def random_skewed_matrix(seed, num_rows, num_columns):
    """Return a random sparse matrix of small integer values with a dense first row and first column."""
    rng = np.random.default_rng(seed)
    nonzero_mask = rng.random((num_rows, num_columns)) < 0.1
    nonzero_mask[0] = nonzero_mask[:, 0] = True
    return nonzero_mask * rng.integers(1, 6, (num_rows, num_columns)).astype(float)


@settings(deadline=None, database=None)
@given(pieces, st.integers(1, 9), st.sampled_from([None, 1, 3]))
def test_row_sums_are_independent_of_batch_boundaries(
    spark, partial_rows, batch_size, top_k
):
    sums = defaultdict(lambda: defaultdict(float))
    for row, factor, cells in partial_rows:
        for column, value in cells:
            sums[row][column] += factor * value
    expected = [
        (row, column, value)
        for row, cells in sums.items()
        for column, value in cells.items()
        if not np.isnan(value)
        and (top_k is None or sum(other > value for other in cells.values()) < top_k)
    ]
    table = make_arrow_table(
        PIECE_SCHEMA,
        [(row, factor, *map(list, zip(*cells))) for row, factor, cells in partial_rows],
    ).sort_by("row")
    batches = RowSumAggregator("row", ["column"], top_k)(table.to_batches(batch_size))
    assert_rows_equal(
        [tuple(cell.values())[:3] for batch in batches for cell in batch.to_pylist()],
        expected,
    )


def test_row_sums_raise_on_integer_overflow():
    batch = pa.record_batch(
        {
            "row": [1, 1],
            "_factor": [2**31] * 2,
            "column": [[1]] * 2,
            "value": [[2**31]] * 2,
        }
    )
    with pytest.raises(OverflowError):
        list(RowSumAggregator("row", ["column"], None)([batch]))


@pytest.mark.parametrize("hot", [False, True], ids=["whole", "tiled and wide"])
@pytest.mark.parametrize(
    "best", [None, 40], ids=["all cells", "room for all in a top list"]
)
def test_sparse_product_matches_dense_product(spark, request, hot, best):
    if hot:
        request.getfixturevalue("everything_is_hot")
    left = random_skewed_matrix(1, 30, 60)
    right = random_skewed_matrix(2, 60, 40)
    addend = np.zeros((30, 40))
    addend[[0, 0, 3, 3], [1, 2, 1, 2]] = NAN, 0.5, NAN, 0.5
    product = SparseProduct(
        create_sparse_df(spark, "row bigint, key bigint, value double", left),
        create_sparse_df(spark, "key bigint, column bigint, value double", right),
        "key",
    )
    cells = product.cells(
        create_sparse_df(spark, "row bigint, column bigint, value double", addend), best
    )
    sums = left @ right + addend
    term_counts = np.sign(left) @ np.sign(right) + (addend != 0)
    expected_indices = zip(*np.nonzero(term_counts * ~np.isnan(sums)))
    assert_rows_equal(
        cells, [(*index, sums[index], term_counts[index]) for index in expected_indices]
    )


@pytest.mark.parametrize("negative", ["ratings", "weights"])
def test_pruned_top_k_is_exact_and_most_lists_need_no_fallback(
    spark, monkeypatch, negative
):
    monkeypatch.setattr("cowatch.operators.joins.PROBED_SHARE", 1.0)
    for name, value in {
        "LONG_COLUMN": 100,
        "LEAST_TERMS_TO_PRUNE": 0,
        "MARGINS": (10,),
    }.items():
        monkeypatch.setattr(pruning, name, value)
    rng = np.random.default_rng(3)
    matrices = {
        "ratings": random_skewed_matrix(4, 80, 150),
        "weights": random_skewed_matrix(5, 150, 150) * rng.random((150, 150)),
    }
    matrices[negative] *= np.where(rng.random(matrices[negative].shape) < 0.3, -1, 1)
    ratings, weights = matrices.values()
    if negative == "weights":
        weights[:, 0] = -np.abs(weights[:, 0]) * (np.arange(150) < 120)
    scorer = Scorer(
        create_sparse_df(spark, {**USER_ITEM_SCHEMA, "rating": "double"}, ratings),
        create_sparse_df(spark, WEIGHTS_SCHEMA, weights),
    )

    scores = np.where(
        (np.abs(ratings) @ np.abs(weights.T) > 0) & (ratings == 0),
        ratings @ weights.T,
        -np.inf,
    )
    expected = [
        (user, rank, item, row[item])
        for user, row in enumerate(scores)
        for rank, item in enumerate(np.argsort(-row, kind="stable")[:3], start=1)
        if row[item] > -np.inf
    ]
    (verified_lists,), fallback_scorer = pruning.prune_long_columns(
        scorer, 3, rounded=True
    )
    assert verified_lists.count() > len(expected) / 2
    assert_rows_equal(verified_lists.unionByName(fallback_scorer.lists(3)), expected)
