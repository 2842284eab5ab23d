"""Test top-k recommendations from latent factors against dense matrix multiplication."""

import numpy as np

from cowatch.models.factors import LatentFactors
from cowatch.operators import dot_products
from cowatch.sources.tables import USER_ITEM_SCHEMA
from tests.support import assert_rows_equal, make_df
from tests.traffic import measure_shuffle_bytes


def make_factors(spark, user_factors, item_factors):
    keyed_factors = {"user_id": user_factors, "item_id": item_factors}.items()
    return LatentFactors(
        *(
            make_df(
                spark, f"{key} bigint, vector array<double>", enumerate(matrix.tolist())
            )
            for key, matrix in keyed_factors
        )
    )


def test_top_k_is_exact_across_tiles_with_ties_zero_vectors_and_few_unseen_items(
    spark, monkeypatch
):
    for name, value in {
        "TILE_SIDE": 40,
        "ITEMS_PER_BAND": 25,
        "ITEMS_PER_GROUP": 6,
        "USERS_AT_ONCE": 7,
    }.items():
        monkeypatch.setattr(dot_products, name, value)
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        rng.integers(-2, 5, (size, 3)).clip(0).astype(float) for size in (60, 150)
    )
    seen_mask = rng.random((60, 150)) < 0.2
    user_factors[0], seen_mask[1, 2:] = 0, True
    expected = [
        (user, rank, item, scores[item])
        for user, scores in enumerate(
            np.where(seen_mask, -1, user_factors @ item_factors.T)
        )
        for rank, item in enumerate(np.argsort(-scores, kind="stable")[:4], start=1)
        if scores[item] >= 0
    ]
    factors = make_factors(spark, user_factors, item_factors)
    recommendations_df = factors.recommend(
        factors.users.select("user_id"),
        make_df(spark, USER_ITEM_SCHEMA, np.argwhere(seen_mask).tolist()),
        4,
    )
    assert_rows_equal(recommendations_df, expected)


def test_recommend_shuffles_vectors_instead_of_dot_products(spark):
    rng = np.random.default_rng(1)
    factors = make_factors(spark, rng.random((300, 8)), rng.random((2_000, 8)))
    seen_df = make_df(spark, USER_ITEM_SCHEMA, [(0, 0)])
    assert (
        measure_shuffle_bytes(
            spark, lambda: factors.recommend(factors.users.select("user_id"), seen_df)
        )
        < 300 * 2_000
    )
