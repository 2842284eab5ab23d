"""The executor-side steps of `cowatch.operators.pair_counts`, which run on Arrow batches.

A block is one task's output for one bucket: a few numeric columns, packed and compressed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from cowatch.operators import packing

BLOCK_SCHEMA = "_bucket int, _of_items boolean, _bytes int, _packed binary"
CELL_SCHEMA = "row_item bigint, col_item bigint, weight double, divisor double"
# Approximate number of views that a task sorts by bucket at a time. Larger values produce larger blocks.
VIEWS_PER_WINDOW = 500_000
TERMS_AT_ONCE = 100_000


def _blocks(
    buckets: np.ndarray, *columns: np.ndarray, of_items: bool = False
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts, sizes = np.unique(
        buckets[order], return_index=True, return_counts=True
    )
    for chunk in packing.chunk_slices(sizes, TERMS_AT_ONCE):
        indices, offsets = order[
            packing.expand_ranges(starts[chunk], sizes[chunk])
        ], np.append(0, sizes[chunk].cumsum())
        lists = (
            pa.ListArray.from_arrays(offsets.astype(np.int32), column[indices])
            for column in columns
        )
        packed = packing.pack_lists(*lists).to_pylist()
        yield pa.record_batch(
            {
                "_bucket": pa.array(bucket_ids[chunk], pa.int32()),
                "_of_items": [of_items] * len(packed),
                "_bytes": pa.array(map(len, packed), pa.int32()),
                "_packed": [
                    pa.compress(block, "zstd", asbytes=True) for block in packed
                ],
            }
        )


def _unpack_blocks(
    blocks: pa.Table, *dtypes: str, of_items: bool = False
) -> list[np.ndarray]:
    """Decode the output of `_blocks` into columns of the given Spark types."""
    blocks = blocks.filter(blocks["_of_items"].to_numpy() == of_items)
    compressed = blocks["_packed"].to_pylist()
    sizes = blocks["_bytes"].to_numpy()
    decoded_chunks = [
        [np.empty(0, float if dtype == "double" else np.int64) for dtype in dtypes]
    ]
    for chunk in packing.chunk_slices(sizes, 4 * TERMS_AT_ONCE):
        packed = [
            pa.decompress(*block, "zstd", asbytes=True)
            for block in zip(compressed[chunk], sizes[chunk].tolist())
        ]
        decoded_chunks.append(packing.unpack_lists(pa.array(packed), dtypes)[1])
    return [np.concatenate(column) for column in zip(*decoded_chunks)]


def _sum_by_key(values: np.ndarray, **keys: np.ndarray) -> list[np.ndarray]:
    """Sum `values` by key, and return the sums followed by the key columns."""
    sums = (
        pa.table({**keys, "n": values})
        .group_by(list(keys), use_threads=False)
        .aggregate([("n", "sum")])
    )
    return [sums[name].to_numpy() for name in ("n_sum", *keys)]


def _rebatch_by_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of view lists into batches of about `VIEWS_PER_WINDOW` views."""
    buffered, num_views = [], 0
    for batch in batches:
        sizes = batch["item_id"].value_lengths().to_numpy()
        for chunk in packing.chunk_slices(sizes, TERMS_AT_ONCE):
            buffered.append(batch[chunk])
            num_views += sizes[chunk].sum()
            if num_views >= VIEWS_PER_WINDOW:
                yield pa.concat_batches(buffered)
                buffered, num_views = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions the rows or columns of C into `count` buckets. `wide` maps hot items to their number of splits."""

    count: int
    wide: Mapping[int, int]

    def _parts(self, items: np.ndarray) -> np.ndarray:
        indices = pd.Index(np.fromiter(self.wide, np.int64)).get_indexer(items)
        return np.array([*self.wide.values(), 1])[indices]

    def _of(self, items: np.ndarray, salts: np.ndarray) -> np.ndarray:
        split_ids = salts.astype(np.int64) % self._parts(items)
        return (
            (pd.util.hash_array(items) % self.count).astype(np.int64) + split_ids
        ) % self.count

    def of_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row to all of its item's buckets. The last column must be `item_id`."""
        for table in packing.rebatch(batches, VIEWS_PER_WINDOW):
            num_splits = self._parts(table["item_id"].to_numpy())
            *value_cols, items = (
                np.repeat(column.to_numpy(), num_splits) for column in table.columns
            )
            yield from _blocks(
                self._of(items, np.arange(len(items))),
                *value_cols,
                items,
                of_items=True,
            )

    def terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate the item pairs in each user's view list, pre-aggregate them, and bucket them by row item."""
        for view_lists in _rebatch_by_views(batches):
            sizes = view_lists["item_id"].value_lengths().to_numpy().astype(np.int64)
            items, counts = (
                view_lists[name].flatten().to_numpy() for name in ("item_id", "n")
            )
            starts, lengths = np.repeat(sizes.cumsum() - sizes, sizes), np.repeat(
                sizes, sizes
            )
            buckets = self._of(
                items,
                np.repeat(pd.util.hash_array(view_lists["user_id"].to_numpy()), sizes),
            )
            order = np.lexsort((items, buckets))
            for view_idx in (
                order[chunk]
                for chunk in packing.chunk_slices(lengths[order], TERMS_AT_ONCE)
            ):
                row_idx = np.repeat(view_idx, lengths[view_idx])
                col_idx = packing.expand_ranges(starts[view_idx], lengths[view_idx])
                products = counts[row_idx] * counts[col_idx]
                n, bucket, row, column = _sum_by_key(
                    products,
                    bucket=buckets[row_idx],
                    row=items[row_idx],
                    column=items[col_idx],
                )
                yield from _blocks(bucket, column, n, row)

    def rows(self, blocks: pa.Table) -> pa.Table:
        """Sum one bucket's terms per cell, attach the row totals, and rebucket the sums by column item."""
        column, n, row = _unpack_blocks(blocks, "bigint", "double", "bigint")
        if not len(n):
            return blocks[:0]
        n, row, column = _sum_by_key(n, row=row, column=column)
        totals, items = _unpack_blocks(blocks, "double", "bigint", of_items=True)
        divisor = totals[pd.Index(items).get_indexer(row)]
        return pa.Table.from_batches(
            _blocks(self._of(column, pd.util.hash_array(row)), column, n, divisor, row)
        )


def wanted_columns(blocks: pa.Table) -> pa.Table:
    """Return one bucket's cells for the requested columns, sorted by column, merging the partial sums of hot rows."""
    column, n, divisor, row = _unpack_blocks(
        blocks, "bigint", "double", "double", "bigint"
    )
    is_requested = np.isin(column, *_unpack_blocks(blocks, "bigint", of_items=True))
    n, row, column, divisor = _sum_by_key(
        n[is_requested],
        row=row[is_requested],
        column=column[is_requested],
        divisor=divisor[is_requested],
    )
    cells = pa.table(
        {"row_item": row, "col_item": column, "weight": n, "divisor": divisor}
    )
    return cells.take(np.lexsort((row, column)))
