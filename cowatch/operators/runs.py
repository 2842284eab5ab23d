"""Helpers for tables stored in runs, where rows with the same key are contiguous.

Spark shuffles row by row, at a cost of a dozen bytes or more per row. A run can be packed map-side and
shuffled as a single row. Tasks process bounded batches, so a long run is split into several packed rows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.operators import packing
from cowatch.runtime import MOST_ROWS_PER_TASK

ROWS_PER_WINDOW = 100_000


def pack_rows_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return (*keys, _packed), with `columns` grouped by key within each batch and encoded by `packing.pack_lists`."""
    keys, columns, batch_size = list(keys), list(columns), ROWS_PER_WINDOW

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packing.rebatch(batches, batch_size):
            grouped = batch.group_by(keys, use_threads=False).aggregate(
                [(name, "list") for name in columns]
            )
            for grouped_batch in grouped.to_batches():
                packed = packing.pack_lists(*grouped_batch.columns[len(keys) :])
                yield grouped_batch.select(keys).append_column("_packed", packed)

    schema = df.select(*keys, F.lit(b"").alias("_packed")).schema.toNullable()
    return df.select(*keys, *columns).mapInArrow(pack_batches, schema)


def in_runs(df: DataFrame, key: str, size: float) -> DataFrame:
    """Repartition about `size` rows by `key` and sort within partitions. Bigint columns must not contain nulls.

    A numeric table is shuffled in packed blocks, which are smallest when its last column is the most repetitive.
    """
    column_names, dtypes = zip(*df.dtypes)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    batch_size = ROWS_PER_WINDOW
    num_partitions = max(
        1,
        min(parallelism, math.ceil(size / batch_size)),
        math.ceil(size / MOST_ROWS_PER_TASK),
    )
    if size <= batch_size or not set(dtypes) <= {"bigint", "double"}:
        return df.repartition(num_partitions, key).sortWithinPartitions(key)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in (batch["_packed"] for batch in batches):
            for chunk in packing.chunk_slices(
                pc.binary_length(blocks).to_numpy(), 4 * batch_size
            ):
                _, columns = packing.unpack_lists(blocks[chunk], dtypes)
                null_masks = (
                    (values.view(np.int64) == packing.NULL_SENTINEL)
                    & (values.dtype.kind == "f")
                    for values in columns
                )
                yield pa.record_batch(
                    [
                        pa.array(values, mask=mask)
                        for values, mask in zip(columns, null_masks)
                    ],
                    list(column_names),
                )

    packed_df = pack_rows_by_key(
        df.withColumn("_task", bucket(F.lit(num_partitions), key)),
        ["_task"],
        column_names,
    )
    return (
        packed_df.repartitionById(num_partitions, "_task")
        .mapInArrow(unpack_batches, df.schema.toNullable())
        .sortWithinPartitions(key)
    )
