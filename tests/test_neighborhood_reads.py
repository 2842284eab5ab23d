"""Tests for how many times neighborhood size tuning scans the model."""

import pytest

from cowatch.operators import products
from cowatch.plans import quality, quality_sql
from cowatch.sources.tables import TIMED_RATINGS_SCHEMA
from tests.support import assert_matches_sql, assert_rows_equal, write_parquet
from tests.traffic import measure_rows_read


def test_model_is_scanned_only_to_plan_and_compute_the_product(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(products, "MOST_CELLS_PER_ROW", 20_000)
    monkeypatch.setattr(products, "MOST_TERMS_PER_ROW", 100_000)
    write_parquet(
        tmp_path / "ratings.parquet",
        TIMED_RATINGS_SCHEMA,
        [(seq, seq // 121, seq, 3.0, None) for seq in range(20 * 121)],
    )
    report, num_columns = [], 20 * 120
    rows_read = measure_rows_read(
        spark,
        lambda: report.extend(
            quality.tune_neighborhood_size(spark, str(tmp_path)).collect()
        ),
    )
    assert_rows_equal(
        report, [(size, num_columns * size, 20, 0, 0.0) for size in (5, 20, 50, 100)]
    )
    assert rows_read < 2.5 * num_columns * 100


@pytest.mark.parametrize("items_per_user", [0, 1, 9])
def test_tuning_matches_sql_with_nulls_duplicates_and_empty_models(
    spark, tmp_path, items_per_user
):
    pairs = [
        (user, (user * 7 + step * step) % 31)
        for user in range(25)
        for step in range(items_per_user)
    ]
    ratings = [4.0, None, 1.5, float("nan"), -2.0]
    pairs += [*pairs[::4], (None, 1), (1, None)]
    rows = [(seq, *pair, ratings[seq % 5], None) for seq, pair in enumerate(pairs)]
    write_parquet(
        tmp_path / "ratings.parquet", TIMED_RATINGS_SCHEMA, [*rows, *rows[::6]]
    )
    report = quality.tune_neighborhood_size(spark, str(tmp_path))
    assert_matches_sql(report, quality_sql.TUNE_NEIGHBORHOOD_SIZE, str(tmp_path))
