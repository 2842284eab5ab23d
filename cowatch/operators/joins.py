"""Skew-resistant joins, for data where one key holds a large share of the rows.

Use `lookup_join` for many-to-one joins and `tiled_join` for many-to-many joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cowatch.functions.numeric import bucket
from cowatch.operators import packing
from cowatch.operators.runs import pack_rows_by_key
from cowatch.runtime import (
    MOST_ROWS_PER_TASK,
    materialize,
    estimate_size_bytes,
    choose_task_count,
)

# A key with more rows than this on either side of a many-to-many join is split into tiles.
TILE_SIDE = 1024
# Sampling fraction for hot key detection. It only affects how the work is partitioned, never the result.
PROBED_SHARE = 1 / 32
# A sample up to this size is aggregated in a single task to avoid shuffles.
SMALL_PROBE_BYTES = 2 << 20
LEAST_TERMS_PER_TASK = 100_000
PACK_BATCH_ENTRIES = 30_000
# Maximum number of keys to broadcast in order to avoid shuffling a much larger table.
MAX_BROADCAST_KEYS = 300_000

JoinKeys = str | Sequence[str]


def normalize_keys(keys: JoinKeys) -> list[str]:
    """Return one or more column names as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` with one row per key, keeping Spark's skew join optimization available.

    Spark broadcasts the table if it is small and otherwise splits skewed partitions, but only if the
    join shares no shuffle with an upstream or downstream aggregation. Most lookup tables here are such
    aggregations, so the join condition starts with a number derived from the key, which also sorts faster.
    """
    left_keys = normalize_keys(on)
    right_keys = [f"_their_{key}" for key in left_keys]
    if len(left_keys) == 1 and isinstance(
        df.schema[left_keys[0]].dataType, IntegralType
    ):
        condition = [F.bitwise_not(*left_keys) == F.bitwise_not(*right_keys)]
    else:
        cast_keys = [
            F.col(right).try_cast(df.schema[left].dataType)
            for left, right in zip(left_keys, right_keys)
        ]
        condition = [
            F.xxhash64(*left_keys) == F.xxhash64(*cast_keys),
            *(F.col(left) == right for left, right in zip(left_keys, cast_keys)),
        ]
    return df.join(
        table.withColumnsRenamed(dict(zip(left_keys, right_keys))), condition, how
    ).drop(*right_keys)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi-join `df` to `keys_df` if that has few enough keys to broadcast; otherwise return `df` unchanged."""
    keys = materialize(keys_df.select(normalize_keys(on)).distinct())
    return (
        df
        if keys.count() > MAX_BROADCAST_KEYS
        else lookup_join(df, F.broadcast(keys), on, "left_semi")
    )


def explode_buckets(buckets: Column) -> Column:
    """Explode each row into one row per bucket id, from 0 to `buckets` - 1."""
    return F.explode(F.sequence(F.lit(0), buckets.cast("int") - 1))


def pack_arrays(*array_cols: Column | str) -> Column:
    """Encode equal-length bigint or double arrays as one compact binary value, using `packing.pack_lists`."""

    @F.arrow_udf("binary")
    def pack(*arrays: pa.Array) -> pa.Array:
        chunks = packing.chunk_slices(
            arrays[0].value_lengths().to_numpy(), PACK_BATCH_ENTRIES
        )
        return pa.concat_arrays(
            [
                packing.pack_lists(*(array[chunk] for array in arrays))
                for chunk in chunks
            ]
        )

    return pack(*array_cols)


def _sample_rows(df: DataFrame, draw: int) -> DataFrame:
    """Sample `PROBED_SHARE` of the rows. Seeds are spaced far apart because Spark adds the partition index to them."""
    return df.sample(PROBED_SHARE, seed=draw << 24)


def estimate_key_counts(on: JoinKeys, **sides: DataFrame) -> DataFrame:
    """Estimate the row count per key for each side, in a column named after that side.

    Rare keys may be missing. The error is about 20% for a key with `TILE_SIDE` rows, and lower for larger keys.
    """
    keys = normalize_keys(on)
    samples = (
        _sample_rows(df.select(*keys, F.lit(i).alias("_side")), i)
        for i, df in enumerate(sides.values())
    )
    count_exprs = (
        (F.count_if(F.col("_side") == i) / PROBED_SHARE).alias(name)
        for i, name in enumerate(sides)
    )
    sampled = reduce(DataFrame.union, samples)
    if estimate_size_bytes(sampled) <= SMALL_PROBE_BYTES:
        sampled = sampled.coalesce(1)
    return sampled.groupBy(keys).agg(*count_exprs)


@dataclass(frozen=True)
class JoinTiling:
    """The two sides of a many-to-many join, with hot keys salted to balance the work.

    The cost of a key is the product of its two row counts, which Spark's own skew handling can't
    detect. A key with over `TILE_SIDE` rows on either side is therefore split into a grid: left rows are
    hashed to a `_lane` salt, right rows to a `_chunk` salt, and each tile becomes a separate join key.

    The right columns listed in `compact` are also provided as one binary value per tile, `_packed`.
    If the right rows are clustered by key (`in_runs`), they are packed before the shuffle and only provided that way.
    """

    left: DataFrame
    right: DataFrame
    keys: list[str]
    terms: float
    left_rows: float
    right_rows: float
    compact: Sequence[str] = ()
    in_runs: bool = False

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, on: JoinKeys) -> Self:
        """Detect and salt the hot keys of two materialized sides. Salts are row hashes, so merge duplicates first."""
        keys = normalize_keys(on)
        key_counts = estimate_key_counts(keys, left_rows=left, right_rows=right)
        is_hot = F.greatest("left_rows", "right_rows") > TILE_SIDE
        output_rows = F.greatest("left_rows", F.lit(1)) * F.greatest(
            "right_rows", F.lit(1)
        )
        totals = (
            F.zeroifnull(F.sum(column))
            for column in (output_rows, "left_rows", "right_rows")
        )
        num_terms, *row_counts, num_hot_keys = key_counts.agg(
            *totals, F.count_if(is_hot)
        ).first()
        if not num_hot_keys:
            return cls(left, right, keys, num_terms, *row_counts)
        num_tasks = choose_task_count(
            left.sparkSession, num_terms, LEAST_TERMS_PER_TASK
        )
        num_lanes = F.least(
            F.ceil(F.col("left_rows") / TILE_SIDE), F.lit(num_tasks)
        ).alias("_lanes")
        num_chunks = F.ceil(F.col("right_rows") / TILE_SIDE).alias("_chunks")
        grid = materialize(
            key_counts.filter(is_hot).select(*keys, num_lanes, num_chunks)
        )
        grid = F.broadcast(grid) if num_hot_keys <= MAX_BROADCAST_KEYS else grid
        left = _assign_tiles(left, grid, keys, split="_lane", repeat="_chunk")
        right = _assign_tiles(right, grid, keys, split="_chunk", repeat="_lane")
        return cls(left, right, [*keys, "_lane", "_chunk"], num_terms, *row_counts)

    @property
    def on(self) -> list[str]:
        """The original join keys, without the salt columns."""
        return [key for key in self.keys if key not in ("_lane", "_chunk")]

    @property
    def tasks(self) -> int:
        """The number of tasks to use for the join."""
        min_tasks = math.ceil(max(self.left_rows, self.right_rows) / MOST_ROWS_PER_TASK)
        return max(
            min_tasks,
            choose_task_count(self.left.sparkSession, self.terms, LEAST_TERMS_PER_TASK),
        )

    def terms_by(self, column: str) -> DataFrame:
        """Estimate the number of joined rows, `terms`, for each frequent value of a left-side column."""
        sampled = _sample_rows(self.left.select(column, *self.keys), draw=1)
        with_counts = lookup_join(
            sampled, estimate_key_counts(self.keys, _partners=self.right), self.keys
        )
        return with_counts.groupBy(column).agg(
            (F.sum("_partners") / PROBED_SHARE).alias("terms")
        )

    def pieces(self) -> DataFrame:
        """Return the unexploded join: each left row with the right rows of its tile, as one array per column.

        The arrays pass through a generator expression. Otherwise Spark would treat this as a many-to-one
        join, estimate the output to be as small as the inputs, and might broadcast it all downstream.
        """
        num_tasks = self.tasks
        left = self.left.repartition(num_tasks, *self.keys)
        if self.compact and self.in_runs:
            packed_right = pack_rows_by_key(
                self.right, self.keys, self.compact
            ).repartition(num_tasks, *self.keys)
            tiles = packed_right.groupBy(self.keys).agg(
                F.collect_list("_packed").alias("_packed")
            )
            tiles = tiles.select(*self.keys, F.inline(F.array(F.struct("_packed"))))
            joined = left.join(tiles.hint("merge"), self.keys).drop("_lane", "_chunk")
            return joined.withColumn("_packed", F.explode("_packed"))
        value_cols = [
            column for column in self.right.columns if column not in self.keys
        ]
        struct_of_arrays = F.struct(
            [F.col("_rows")[column].alias(column) for column in value_cols]
        )
        arrays = (
            self.right.repartition(num_tasks, *self.keys)
            .groupBy(self.keys)
            .agg(F.collect_list(F.struct(value_cols)).alias("_rows"))
            .select(*self.keys, F.inline(F.array(struct_of_arrays)))
        )
        if self.compact:
            arrays = arrays.withColumn("_packed", pack_arrays(*self.compact))
        return left.join(arrays.hint("merge"), self.keys).drop("_lane", "_chunk")


def _assign_tiles(
    df: DataFrame, grid: DataFrame, keys: list[str], split: str, repeat: str
) -> DataFrame:
    """Hash each row to one value of the `split` salt, and replicate it for every value of the `repeat` salt."""
    num_splits, num_replicas = (
        F.greatest(f"{axis}s", F.lit(1)) for axis in (split, repeat)
    )
    return lookup_join(df, grid, keys).select(
        *df.columns,
        bucket(num_splits, *df.columns).alias(split),
        explode_buckets(num_replicas).alias(repeat),
    )


def explode_arrays(df: DataFrame, packed: Sequence[str]) -> DataFrame:
    """Explode the equal-length arrays in the `packed` columns into one row per position."""
    first_col, *other_cols = packed
    exploded = df.select(
        *df.drop(first_col).columns, F.posexplode(first_col).alias("_at", first_col)
    )
    return exploded.withColumns(
        {column: F.col(column)[F.col("_at")] for column in other_cols}
    ).drop("_at")


def tiled_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `left.join(right, on)` for two materialized sides, salting hot keys to avoid skew."""
    return explode_arrays(
        JoinTiling.of(left, right, on).pieces(), right.drop(*normalize_keys(on)).columns
    )
