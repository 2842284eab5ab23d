"""Sums by key pair in lexicographic order, using a single shuffle for both aggregation and sorting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators import packing
from cowatch.operators.joins import explode_arrays
from cowatch.runtime import MOST_ROWS_PER_TASK, range_partition, materialize

TERMS_PER_WINDOW = 100_000
# Range partitioning balances the number of arrays per partition, so cap their length to avoid skew.
MOST_SUMS_PER_LIST = 256


def _partial_sums(terms: DataFrame) -> DataFrame:
    """Pre-aggregate (first, second, value) per batch; return each `first` with arrays of `second` keys and sums."""
    (first_col, second_col, value_col), batch_size, max_length = (
        terms.columns,
        TERMS_PER_WINDOW,
        MOST_SUMS_PER_LIST,
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in packing.rebatch(batches, batch_size):
            sums = chunk.group_by([first_col, second_col], use_threads=False).aggregate(
                [(value_col, "sum")]
            )
            sums = sums.sort_by(
                [
                    (name, "ascending")
                    for name in (first_col, f"{value_col}_sum", second_col)
                ]
            )
            ids, *columns = (column.combine_chunks() for column in sums.columns)
            indices = np.arange(len(ids))
            is_group_start = np.append(True, pc.not_equal(ids[1:], ids[:-1]))
            starts = np.flatnonzero(
                (indices - np.maximum.accumulate(indices * is_group_start)) % max_length
                == 0
            )
            offsets = np.append(starts, len(ids)).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, column) for column in columns
            )
            yield pa.record_batch(
                [ids.take(starts), *list_arrays], [first_col, second_col, value_col]
            )

    output_template = terms.select(
        first_col,
        F.array(second_col).alias(second_col),
        F.array(value_col).alias(value_col),
    )
    return terms.mapInArrow(aggregate_batches, output_template.schema.toNullable())


def sum_in_text_order(terms: DataFrame, separator: str) -> DataFrame:
    """Sum the double values of (first, second, value) by key pair, in the byte order of `first<separator>second`.

    Keys must not be null, and `first` must not contain the separator. Map-side aggregation is most
    effective when the input is clustered by `first`. If any `first` key has too many rows for one
    task, all rows are partitioned by both keys instead.
    """
    first_col, second_col, value_col = terms.columns
    partial_sums = materialize(_partial_sums(terms))
    key_sizes = partial_sums.groupBy(first_col).agg(
        F.sum(F.size(second_col)).alias("size")
    )
    total_rows, max_rows_per_key = key_sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    sort_exprs = F.concat(first_col, F.lit(separator)), F.col(second_col).cast("string")
    if max_rows_per_key > MOST_ROWS_PER_TASK:
        rows = explode_arrays(partial_sums, [second_col, value_col])
        keys = {"_first": sort_exprs[0], "_second": sort_exprs[1]}
        rows = range_partition(rows.withColumns(keys), total_rows, *keys)
    else:
        keys = {"_first": sort_exprs[0]}
        rows = explode_arrays(
            range_partition(partial_sums.withColumns(keys), total_rows, *keys),
            [second_col, value_col],
        )
    sums = rows.groupBy(*keys, first_col, second_col).agg(
        F.sum(value_col).alias(value_col)
    )
    return sums.select(terms.columns).sortWithinPartitions(F.concat(*sort_exprs))
