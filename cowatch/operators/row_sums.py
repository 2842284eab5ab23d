"""Executor-side aggregation of Arrow batches for `cowatch.operators.products.SparseProduct`.

Each task receives pieces sorted by matrix row. A piece is one left-matrix entry together with the
right-matrix entries it is multiplied by. Only a few rows, or part of a long row, are unpacked at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cowatch.operators import packing

# Target number of terms per block, sized to fit in the CPU cache.
TERMS_PER_BLOCK = 100_000
# Rows with more terms than this are aggregated incrementally, so a task buffers their cells instead of their terms.
MOST_HELD_TERMS = 300_000
# The cells of such a row are hash-partitioned by column id into this many shards.
SHARDS_PER_ROW = 32
# Values within this tolerance may tie after rounding to nine decimals.
TIE_TOLERANCE = 2e-9


def _piece_lengths(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["value"].value_lengths().to_numpy()


def _check_int64_overflow(terms: pa.Table) -> None:
    is_integer = pa.types.is_integer(terms["value"].type)
    if is_integer and np.abs(np.bincount(terms["_row"], terms["value"])).max() >= 2**63:
        raise OverflowError("the counts of a row add up to more than 64 bits")


@dataclass(frozen=True)
class RowSumAggregator:
    """Aggregates pieces into output cells.

    A piece has the id `row`, the left value `_factor`, and arrays of equal length: the right `value`s and
    one per name in `column`, the first of which is the column id. A cell is (row, *column, value, terms).
    If `packed` lists their Spark types, the arrays arrive in one binary column, `_packed`, with the values last.
    The columns in `of_row` are constant across a row's pieces and are appended to each of its cells.
    """

    row: str
    column: list[str]
    best: int | None
    packed: list[str] | None = None
    of_row: Sequence[str] = ()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {}
        for block, row_continues in self._blocks(
            self.unpacked(batches) if self.packed else batches
        ):
            sums = self._add(self._terms(block), ([], "count_all"))
            if shards or row_continues:
                self._add_to_shards(shards, sums)
            if not row_continues:
                for cells in (
                    self._finished(list(shards.values())) if shards else [sums]
                ):
                    yield from self._cells(block, cells).to_batches(TERMS_PER_BLOCK)
                shards = {}

    def _add_to_shards(self, shards: dict[int, pa.Table], sums: pa.Table) -> None:
        """Merge partial sums into a long row one shard at a time, as grouping needs many times its input's memory."""
        shard_ids = (
            pd.util.hash_array(sums[self.column[0]].to_numpy(), categorize=False)
            % SHARDS_PER_ROW
        )
        for shard_id in np.unique(shard_ids).tolist():
            cells = sums.filter(shard_ids == shard_id)
            if shard_id in shards:
                cells = self._add(
                    pa.concat_tables([shards[shard_id], cells]), ("terms", "sum")
                )
            shards[shard_id] = cells

    def _finished(self, shards: list[pa.Table]) -> list[pa.Table]:
        """Return a long row's shards, or a single table of each shard's top cells if `best` is set."""
        _check_int64_overflow(pa.concat_tables(shards))
        if self.best is None:
            return shards
        return [pa.concat_tables(cells.take(self._wanted(cells)) for cells in shards)]

    def unpacked(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode packed pieces into array columns."""
        for batch in batches:
            for chunk in packing.chunk_slices(
                pc.binary_length(batch["_packed"]).to_numpy(), 2 * TERMS_PER_BLOCK
            ):
                lengths, columns = packing.unpack_lists(
                    batch["_packed"][chunk], self.packed
                )
                offsets = np.append(0, lengths.cumsum()).astype(np.int32)
                pieces = {
                    name: batch[name][chunk]
                    for name in (self.row, "_factor", *self.of_row)
                }
                for name, values in zip([*self.column, "value"], columns):
                    is_null = values.view(np.int64) == packing.NULL_SENTINEL
                    mask = is_null if name != self.column[0] and is_null.any() else None
                    pieces[name] = pa.ListArray.from_arrays(
                        offsets, pa.array(values, mask=mask)
                    )
                yield pa.record_batch(pieces)

    def _row_starts(self, pieces: pa.RecordBatch) -> np.ndarray:
        row_ids = pieces[self.row]
        return np.flatnonzero(np.append(True, pc.not_equal(row_ids[1:], row_ids[:-1])))

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, bool]]:
        """Rebatch pieces as (block, row_continues). A block ends on a row boundary or is part of one unfinished row."""
        buffered = []
        for batch in (
            source[chunk]
            for source in batches
            for chunk in packing.chunk_slices(_piece_lengths(source), MOST_HELD_TERMS)
        ):
            row_starts = self._row_starts(batch)[1:]
            if buffered and buffered[-1][self.row][-1] != batch[self.row][0]:
                row_starts = np.append(0, row_starts)
            block_ids = batch["value"].offsets.to_numpy()[row_starts] // TERMS_PER_BLOCK
            boundaries = [0, *row_starts[np.diff(block_ids, prepend=-1) > 0]]
            for start, end in pairwise(boundaries):
                yield pa.concat_batches([*buffered, batch[start:end]]), False
                buffered = []
            buffered.append(batch[boundaries[-1] :])
            if sum(_piece_lengths(part).sum() for part in buffered) > MOST_HELD_TERMS:
                pieces = pa.concat_batches(buffered)
                last_row_start = self._row_starts(pieces)[-1]
                parts = (pieces[:last_row_start], False), (
                    pieces[last_row_start:-1],
                    True,
                )
                yield from (part for part in parts if len(part[0]))
                buffered = [pieces[-1:]]
        if buffered:
            yield pa.concat_batches(buffered), False

    def _terms(self, pieces: pa.RecordBatch) -> pa.Table:
        """Expand a block into individual terms, with `_row` as the zero-based row index within the block."""
        row_starts = self._row_starts(pieces)
        row_indices = pa.array(
            np.repeat(
                np.arange(len(row_starts)), np.diff(row_starts, append=len(pieces))
            )
        )
        piece_indices = pieces["value"].value_parent_indices()
        terms = {
            "_row": row_indices.take(piece_indices),
            "value": pc.multiply_checked(
                pieces["_factor"].take(piece_indices), pieces["value"].flatten()
            ),
            **{name: pieces[name].flatten() for name in self.column},
        }
        return pa.table(terms)

    def _add(self, terms: pa.Table, count_agg: tuple) -> pa.Table:
        """Sum terms or partial sums by cell, using the `count_agg` aggregation to count the terms."""
        _check_int64_overflow(terms)
        id_col, *attr_cols = self.column
        aggregations = [
            *((name, "max") for name in attr_cols),
            ("value", "sum"),
            count_agg,
        ]
        cells = terms.group_by(["_row", id_col], use_threads=False).aggregate(
            aggregations
        )
        return pa.table(cells.columns, ["_row", *self.column, "value", "terms"])

    def _cells(self, pieces: pa.RecordBatch, cells: pa.Table) -> pa.Table:
        """Filter a block's fully aggregated cells and attach their row ids and row attributes."""
        row_starts = self._row_starts(pieces)
        cells = cells.take(self._wanted(cells))
        row_indices = cells["_row"].to_numpy()
        cell_columns = {name: cells[name] for name in cells.column_names[1:]}
        row_attrs = {
            name: pieces[name].take(row_starts[row_indices]) for name in self.of_row
        }
        return pa.table(
            {
                self.row: pieces[self.row].take(row_starts[row_indices]),
                **cell_columns,
                **row_attrs,
            }
        )

    def _wanted(self, cells: pa.Table) -> np.ndarray:
        """Return the indices, ordered by row, of non-NaN cells that may rank in their row's top `best`."""
        indices = pc.sort_indices(cells["_row"]).to_numpy()
        scores = cells["value"].to_numpy()
        indices = indices[~np.isnan(scores[indices])]
        if self.best is None:
            return indices
        if "divisor" in self.column:
            scores = scores / cells["divisor"].fill_null(1).to_numpy()
        scores = scores[indices]
        row_lengths = np.bincount(cells["_row"].to_numpy()[indices])
        thresholds = np.full(len(row_lengths), -np.inf)
        row_ends = row_lengths.cumsum()
        for row in np.flatnonzero(row_lengths > self.best):
            thresholds[row] = np.partition(
                scores[row_ends[row] - row_lengths[row] : row_ends[row]], -self.best
            )[-self.best]
        return indices[
            ~(
                scores
                < np.repeat(
                    thresholds - TIE_TOLERANCE * (1 + np.abs(thresholds)), row_lengths
                )
            )
        ]
