from pyspark.sql import functions as F

from cowatch.models.biases import BiasModel
from cowatch.operators import resident
from tests.support import assert_rows_equal, to_sorted_tuples
from tests.traffic import random_pairs


def test_large_catalog_gives_same_biases_without_joining_ratings_per_iteration(
    spark, monkeypatch
):
    ratings_df = random_pairs(spark, 200, users=60, items=5).withColumn(
        "rating", F.expr("sin(user_id) + item_id")
    )
    expected = to_sorted_tuples(BiasModel.fit(ratings_df).baselines())
    monkeypatch.setattr(resident, "MOST_BROADCAST_NUMBERS", 0)
    monkeypatch.delattr(resident, "resident_lookup")
    assert_rows_equal(BiasModel.fit(ratings_df).baselines(), expected, rel=1e-8)
