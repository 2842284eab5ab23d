"""Tests for the packed encoding used to shuffle the terms of a sparse matrix product."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cowatch.operators import packing
from cowatch.operators.products import SparseProduct
from tests.support import assert_rows_equal, make_df
from tests.traffic import measure_shuffle_bytes, random_pairs

entries = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False) | st.integers(-9, 9).map(float),
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(entries), min_size=2))
def test_list_packing_round_trip_is_lossless(lists):
    columns = (
        [[entry[field_index] for entry in entry_list] for entry_list in lists]
        for field_index in (0, 1)
    )
    packed = packing.pack_lists(
        *map(pa.array, columns, (pa.list_(pa.int64()), pa.list_(pa.float64())))
    )
    sizes, (ids, values) = packing.unpack_lists(packed[1:], ["bigint", "double"])
    restored = zip(*(np.split(column, sizes.cumsum()[:-1]) for column in (ids, values)))
    assert [sorted(zip(*arrays)) for arrays in restored] == [
        sorted(entry_list) for entry_list in lists[1:]
    ]


def test_product_handles_extreme_ids_and_null_values(spark):
    left = make_df(
        spark, "row bigint, key bigint, value double", [(1, 1, 2.0), (1, 2, 3.0)]
    )
    cells = [(1, 2**63 - 1, 0.25), (2, 2**63 - 1, None), (2, -(2**63), 4.0)]
    product = SparseProduct(
        left, make_df(spark, "key bigint, column bigint, value double", cells), "key"
    )
    assert_rows_equal(product.cells(), [(1, 2**63 - 1, 0.5, 2), (1, -(2**63), 12.0, 1)])


def test_product_shuffles_few_bytes_per_term(spark):
    left = random_pairs(spark, 3_000, users=1_000, items=100).selectExpr(
        "user_id AS row", "item_id", "1.5D AS value"
    )
    right = random_pairs(spark, 50_000, users=20_000, items=100).selectExpr(
        "*", "1 / (item_id + 3) AS value"
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: SparseProduct(left, right, "item_id").cells()
        )
        < 3_000 * 500 * 1.3
    )
