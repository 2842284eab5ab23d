from cowatch.models.spectrum import compute_top_eigenpairs
from cowatch.operators import resident
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_eigenpairs_of_large_catalog_do_not_shuffle_per_user_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(resident, "MOST_BROADCAST_NUMBERS", 0)
    views = random_pairs(spark, 20_000, users=5_000, items=24)
    assert (
        measure_shuffle_bytes(spark, lambda: compute_top_eigenpairs(views).items)
        < 20_000 * 50
    )
