"""Tests for catalogues too large for one task to hold a cell per item in memory."""

import pytest

from cowatch.operators import joins, products
from cowatch.operators.products import SparseProduct
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import WEIGHTS_SCHEMA
from cowatch.streaming import serving
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tests.traffic import measure_shuffle_bytes


@pytest.mark.parametrize("columns, held_rows", [(40, {1, 2}), (400, {2})])
def test_rows_over_cell_limit_skip_in_task_aggregation(
    spark, monkeypatch, columns, held_rows
):
    monkeypatch.setattr(products, "MOST_CELLS_PER_ROW", 100)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    in_task_rows = set()
    original_sum_in_tasks = SparseProduct._sum_in_tasks

    def spy_sum_in_tasks(product, left, *args, best):
        in_task_rows.update(row for (row,) in to_sorted_tuples(left.select("row")))
        return original_sum_in_tasks(product, left, *args, best=best)

    monkeypatch.setattr(SparseProduct, "_sum_in_tasks", spy_sum_in_tasks)
    left = make_df(
        spark,
        "row bigint, key bigint, value bigint",
        [(2, 0, 1), *((1, key, 1) for key in range(20))],
    )
    right = make_df(
        spark,
        "key bigint, column bigint, value bigint",
        [(n // 20, n % columns, 1) for n in range(400)],
    )
    long_row = [
        (1, column, 400 // columns, 400 // columns) for column in range(columns)
    ]
    assert_rows_equal(
        SparseProduct(left, right, "key").cells(),
        [*long_row, *((2, column, 1, 1) for column in range(20))],
    )
    assert in_task_rows == held_rows


@pytest.mark.parametrize("most_picked", [0, 1_000])
def test_batch_column_lookup_does_not_shuffle_weights(
    spark, tmp_path, configure, monkeypatch, most_picked
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(serving, "MOST_PICKED_COLUMNS", most_picked)
    weights = spark.range(20_000).selectExpr(
        "id AS row_item", "id % 100 AS col_item", "1 / (id + 1) AS weight"
    )
    model = KeyedTable(
        spark, str(tmp_path / "model"), WEIGHTS_SCHEMA, ["col_item", "row_item"]
    )
    model.replace("copy", weights)
    histories = make_df(
        spark, "item_id bigint", [(None,), *((item,) for item in range(30))]
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: serving._lookup_weight_columns(model, histories)
        )
        < 20_000
    )
    assert_rows_equal(
        serving._lookup_weight_columns(model, histories).filter("col_item < 30"),
        weights.filter("col_item < 30"),
    )
