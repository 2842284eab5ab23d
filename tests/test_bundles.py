"""Test frequent itemset mining against brute-force subset counting."""

import random
from collections import Counter
from itertools import combinations

from cowatch.operators import bundles
from cowatch.sources.tables import USER_ITEM_SCHEMA
from tests.support import assert_rows_equal, make_df
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_itemsets_are_exact_with_hot_keys_and_long_or_duplicate_baskets(
    spark, everything_is_hot, monkeypatch
):
    monkeypatch.setattr(bundles, "TAILS_PER_TASK", 4)
    baskets = [
        sorted(random.Random(user % 45).sample(range(18), 16 if user < 5 else 6))
        for user in range(70)
    ]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    views_df = make_df(
        spark,
        USER_ITEM_SCHEMA,
        [(user, item) for user, basket in enumerate(baskets) for item in basket],
    )
    assert_rows_equal(
        bundles.mine_frequent_itemsets(views_df, 4),
        [(itemset, len(itemset), n) for itemset, n in support_counts.items() if n >= 4],
    )


def test_larger_itemsets_need_no_extra_shuffle(spark):
    views_df = random_pairs(spark, 4_000, users=400, items=25)
    size_2_bytes, size_4_bytes = (
        measure_shuffle_bytes(
            spark, lambda: bundles.mine_frequent_itemsets(views_df, 5, max_size)
        )
        for max_size in (2, 4)
    )
    assert size_4_bytes < 1.2 * size_2_bytes
