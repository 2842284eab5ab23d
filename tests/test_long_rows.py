"""Tests for aggregating matrix product rows that have far more terms than output cells."""

import numpy as np
import pyarrow as pa
import pytest

from cowatch.operators import row_sums
from cowatch.operators.row_sums import RowSumAggregator


def test_long_row_is_aggregated_in_bounded_memory():
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for _ in range(40):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            arrays = {
                "column": [np.arange(1_000)] * 100,
                "value": [np.full(1_000, 3)] * 100,
            }
            yield pa.record_batch({"row": [7] * 100, "_factor": [2] * 100, **arrays})

    cells = pa.Table.from_batches(
        list(RowSumAggregator("row", ["column"], None)(generate_batches()))
    ).sort_by("column")
    assert cells.to_pylist() == [
        {"row": 7, "column": column, "value": 24_000, "terms": 4_000}
        for column in range(1_000)
    ]
    assert max(allocated_bytes) < 20e6


@pytest.mark.parametrize("batch_size", [1, 2, 5, 100])
def test_partial_aggregation_matches_full_aggregation(monkeypatch, batch_size):
    rows = [1, 2, *[3] * 20, 4, *[5] * 9, 6]
    arrays = {
        "column": [[i % 3, 3] for i in range(len(rows))],
        "value": [[i, 1] for i in range(len(rows))],
    }
    partial_rows = pa.table({"row": rows, "_factor": rows, **arrays})

    def aggregate_cells():
        batches = RowSumAggregator("row", ["column"], 2)(
            partial_rows.to_batches(batch_size)
        )
        return sorted(
            tuple(cell.values()) for batch in batches for cell in batch.to_pylist()
        )

    expected = aggregate_cells()
    monkeypatch.setattr(row_sums, "MOST_HELD_TERMS", 5)
    assert aggregate_cells() == expected
