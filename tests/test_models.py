import math
from collections import defaultdict

import numpy as np
import pytest
from cowatch.models import least_squares
from cowatch.models.least_squares import LeastSquaresSolver
from cowatch.models.likes import PRIOR_RATING_COUNT, build_like_features
from cowatch.sources.tables import USER_ITEM_SCHEMA, TIMED_RATINGS_SCHEMA
from tests.brute_force import leave_last_out_split, read_rows, usable_ratings
from tests.support import assert_rows_equal, make_df, write_parquet, to_sorted_tuples


def read_vectors(spark, path) -> dict[int, np.ndarray]:
    return {
        key: np.array(vector)
        for key, vector in to_sorted_tuples(spark.read.parquet(str(path)))
    }


def write_flipped_holdout_ratings(data_dir: str, path) -> str:
    """Write a copy of the ratings with each held-out like flipped to a dislike and vice versa."""
    _, holdout = leave_last_out_split(usable_ratings(data_dir))
    rows = read_rows(data_dir, "ratings")
    for row in rows:
        if (pair := (row["user_id"], row["item_id"])) in holdout:
            row["rating"] = -50.0 if holdout[pair] >= 4 else 50.0
    return write_parquet(
        path, TIMED_RATINGS_SCHEMA, [tuple(row.values()) for row in rows]
    )


def relative_error(predictions: list[tuple], train: dict) -> float:
    mean = np.mean(list(train.values()))
    errors = np.array(
        [
            (rating - prediction, rating - mean)
            for _, _, rating, prediction in predictions
        ]
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    return model_rmse / baseline_rmse


@pytest.mark.parametrize("confidence", [None, 5.0], ids=["explicit", "implicit"])
def test_factors_satisfy_optimality_conditions_regardless_of_hot_id_sharding(
    spark, monkeypatch, confidence
):
    rng = np.random.default_rng(0)
    rated = rng.random((40, 30)) < 0.15
    rated[0] = rated[:, 0] = True
    values = rated * (1.0 if confidence else rng.normal(size=rated.shape))
    ratings = make_df(
        spark,
        {**USER_ITEM_SCHEMA, "rating": "double"},
        [(*index, values[*index]) for index in np.argwhere(rated).tolist()],
    )
    solver = LeastSquaresSolver(width=3, steps=2, penalty=0.1, confidence=confidence)
    unsharded = [to_sorted_tuples(factors) for factors in solver.fit(ratings)]
    monkeypatch.setattr(least_squares, "ROWS_PER_SHARD", 8)
    for sharded, expected in zip(solver.fit(ratings), unsharded):
        assert_rows_equal(sharded, expected, rel=1e-7)

    user_factors, item_factors = (
        np.array([vector for _, vector in factors]) for factors in unsharded
    )
    weights = 1 + confidence * rated if confidence else rated
    gradient = (
        weights * (user_factors @ item_factors.T - values)
    ) @ item_factors + 0.1 * rated.sum(axis=1, keepdims=True) * user_factors
    assert np.where(
        user_factors == 0, np.minimum(gradient, 0), gradient
    ) == pytest.approx(0, abs=1e-4)


@pytest.mark.parametrize("hot", [False, True], ids=["ordinary", "heavy users"])
def test_like_features_exclude_target_rating_from_neighborhood(
    spark, odd, request, hot
):
    if hot:
        request.getfixturevalue("everything_is_hot")
    train, holdout = leave_last_out_split(usable_ratings(odd))
    mean = np.mean(list(train.values()))
    raters = defaultdict(set)
    for user, item in train:
        raters[item].add(user)
    item_bias = {
        j: sum(train[u, j] - mean for u in users) / (len(users) + PRIOR_RATING_COUNT)
        for j, users in raters.items()
    }
    expected = []
    for user, item in [*train, *holdout]:
        cooccurrences = {
            j: len(raters[item] & raters[j] - {user})
            for u, j in train
            if u == user and j != item
        }
        weighted_residual = sum(
            n * (train[user, j] - mean - item_bias[j]) for j, n in cooccurrences.items()
        )
        total_weight = sum(cooccurrences.values())
        expected.append(
            (
                user,
                item,
                weighted_residual / (total_weight + PRIOR_RATING_COUNT),
                math.log1p(total_weight),
            )
        )
    ratings = make_df(
        spark,
        {**USER_ITEM_SCHEMA, "rating": "double"},
        [(*pair, rating) for pair, rating in train.items()],
    )
    features = build_like_features(
        ratings, make_df(spark, USER_ITEM_SCHEMA, [*train, *holdout])
    )
    assert_rows_equal(
        features.selectExpr("user_id", "item_id", "features[2]", "features[3]"),
        expected,
    )
