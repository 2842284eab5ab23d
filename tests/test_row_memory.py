"""Per-task memory usage when aggregating a row with a cell for every item in a large catalogue."""

import numpy as np
import pyarrow as pa
import pytest

from cowatch.operators import row_sums
from cowatch.operators.row_sums import RowSumAggregator


@pytest.mark.parametrize("kind", [pa.int64(), pa.string()])
def test_long_row_is_aggregated_in_bounded_chunks(monkeypatch, kind):
    monkeypatch.setattr(row_sums, "MOST_HELD_TERMS", 1_000)
    chunk_sizes = []
    original_add = RowSumAggregator._add

    def spy_add(aggregator, terms, count):
        chunk_sizes.append(len(terms))
        return original_add(aggregator, terms, count)

    monkeypatch.setattr(RowSumAggregator, "_add", spy_add)
    columns = pa.array(list(np.arange(80_000).reshape(-1, 100) % 40_000 * 64)).cast(
        pa.list_(kind)
    )
    partial_rows = pa.table(
        {
            "row": [7] * 800,
            "_factor": [2] * 800,
            "column": columns,
            "value": [[3] * 100] * 800,
        }
    )
    cells = pa.Table.from_batches(
        list(RowSumAggregator("row", ["column"], None)(partial_rows.to_batches(5)))
    ).to_pydict()
    assert sorted(map(int, cells["column"])) == list(range(0, 40_000 * 64, 64))
    assert set(zip(cells["row"], cells["value"], cells["terms"])) == {(7, 12, 2)}
    assert max(chunk_sizes) < 3_000
