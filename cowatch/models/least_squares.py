"""Skew-tolerant alternating least squares (ALS): the rows of one id don't have to fit in a single task.

An id's normal equations are sums over its rows. Regular ids are solved in blocks, and each block receives
each vector it needs from the other side only once. The rows of a hot id are split into shards whose partial
sums are combined before solving, so the result doesn't depend on the partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.functions.vectors import length, random_vector, scaled
from cowatch.operators import packing
from cowatch.operators.blocks import Blocks, Task
from cowatch.operators.events import USER_ITEM_KEY, count_by_key
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, release_checkpoints

ROWS_PER_SHARD = 20_000
# Upper bound on the vector elements sent to a block, even if every row needs a different vector.
MAX_VALUES_PER_BLOCK = 90_000_000
# A task solves ids in batches of about this many rows.
ROWS_PER_BATCH = 8_000
# Number of coordinate descent sweeps used to solve for non-negative vectors.
NUM_SWEEPS = 30


@dataclass(frozen=True)
class LeastSquaresSolver:
    """ALS solver for factors of dimension `width`. Each id's L2 regularisation is `penalty` times its row count.

    Without `confidence`, it fits explicit ratings. With it, rows are implicit feedback (Hu, Koren and
    Volinsky, 2008): observed pairs get that much extra weight, and the factors are non-negative.
    """

    width: int
    steps: int
    penalty: float
    confidence: float | None = None
    seed: int = 0

    def fit(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (user_id, vector) and (item_id, vector) for materialized (user_id, item_id, rating) rows."""
        user_side = _Side(ratings, *USER_ITEM_KEY, self.width)
        item_side = _Side(ratings, *reversed(USER_ITEM_KEY), self.width)
        initial = random_vector(F.col("user_id"), self.width, self.seed)
        initial = (
            initial
            if self.confidence is None
            else F.transform(initial, lambda value: F.abs(value))
        )
        user_factors = (
            ratings.select("user_id")
            .distinct()
            .withColumn("vector", scaled(initial, 1 / length(initial)))
        )
        item_factors = user_factors
        for _ in range(self.steps):
            previous_factors = user_factors, item_factors
            item_factors = self._solve(item_side, user_factors)
            user_factors = self._solve(user_side, item_factors)
            release_checkpoints(*previous_factors)
        return user_factors, item_factors

    def _solve(self, side: "_Side", fixed_factors: DataFrame) -> DataFrame:
        solve = self._solver(fixed_factors)
        vectors = side.blocks.visit(
            fixed_factors,
            self._block_task(side, solve),
            f"{side.own} bigint, vector array<double>",
        )
        if side.hot_rows is None:
            return materialize(vectors)

        @F.arrow_udf("array<double>")
        def solve_udf(sums: pa.Array) -> pa.Array:
            return solve(packing.lists_to_matrix(sums))

        shards = lookup_join(side.hot_rows, fixed_factors, side.other).groupBy(
            side.own, "shard"
        )
        shard_matrices = shards.agg(
            F.flatten(
                F.collect_list(F.concat("vector", F.array("rating", F.lit(1.0))))
            ).alias("rows")
        )
        partial_sums = shard_matrices.select(
            side.own, _partial_gram_matrix("rows", self.width + 2).alias("sums")
        )
        totals = partial_sums.select(side.own, F.posexplode("sums").alias("at", "sum"))
        totals = (
            totals.groupBy(side.own, "at")
            .agg(F.sum("sum").alias("sum"))
            .groupBy(side.own)
        )
        totals = totals.agg(
            F.sort_array(F.collect_list(F.struct("at", "sum")))["sum"].alias("sums")
        )
        return materialize(vectors.union(totals.select(side.own, solve_udf("sums"))))

    def _block_task(
        self, side: "_Side", solve: Callable[[np.ndarray], pa.Array]
    ) -> Task:
        key = side.own
        other_key = side.other
        width = self.width

        def solve_block(
            rows: dict[str, np.ndarray], factor_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            other_ids, vector_indices = np.unique(
                rows.pop(other_key), return_inverse=True
            )
            vectors = np.empty((len(other_ids), width))
            for batch in factor_batches:
                vectors[np.searchsorted(other_ids, batch[other_key].to_numpy())] = (
                    packing.lists_to_matrix(batch["vector"])
                )
            # Rows with the same id are contiguous.
            starts = np.flatnonzero(np.append(True, np.diff(rows[key]) != 0))
            sizes = np.diff(starts, append=len(vector_indices))
            for chunk in packing.chunk_slices(sizes, ROWS_PER_BATCH):
                gram_matrices = np.empty((len(sizes[chunk]), width + 2, width + 2))
                for size in np.unique(sizes[chunk]):
                    size_mask = sizes[chunk] == size
                    row_indices = starts[chunk][size_mask, None] + np.arange(size)
                    augmented = np.dstack(
                        [
                            vectors[vector_indices[row_indices]],
                            rows["rating"][row_indices],
                            np.ones(row_indices.shape),
                        ]
                    )
                    gram_matrices[size_mask] = augmented.transpose(0, 2, 1) @ augmented
                yield pa.record_batch(
                    {key: rows[key][starts[chunk]], "vector": solve(gram_matrices)}
                )

        return solve_block

    def _solver(self, fixed_factors: DataFrame) -> Callable[[np.ndarray], pa.Array]:
        """Return a function that solves for factors given per-id Gram matrices (see `_partial_gram_matrix`)."""
        width = self.width
        penalty = self.penalty
        confidence = self.confidence
        global_gram = (
            None if confidence is None else _compute_gram_matrix(fixed_factors, width)
        )

        def solve(sums: np.ndarray) -> pa.Array:
            gram_matrices = sums.reshape(-1, width + 2, width + 2)
            xtx = gram_matrices[:, :width, :width]
            xty = gram_matrices[:, :width, width]
            ridge = penalty * gram_matrices[:, -1:, -1:] * np.eye(width)
            if confidence is None:
                vectors = np.linalg.solve(xtx + ridge, xty[:, :, None])[:, :, 0]
            else:
                systems = global_gram + confidence * xtx + ridge
                vectors = np.zeros(xty.shape)
                for dim in [*range(width)] * NUM_SWEEPS:
                    residual = (1 + confidence) * xty[:, dim] - np.einsum(
                        "ij,ij->i", systems[:, dim], vectors
                    )
                    vectors[:, dim] = np.maximum(
                        vectors[:, dim] + residual / systems[:, dim, dim], 0
                    )
            return packing.matrix_to_lists(vectors)

        return solve


class _Side:
    """Ratings partitioned by user or by item: `blocks` for regular ids, and sharded `hot_rows` if any id is hot."""

    def __init__(self, ratings: DataFrame, key: str, other_key: str, width: int):
        hot_keys = materialize(
            count_by_key(ratings, key, "size").filter(F.col("size") > ROWS_PER_SHARD)
        )
        self.own = key
        self.other = other_key
        self.hot_rows = None
        df = ratings.select(
            *(F.col(name).cast("bigint") for name in USER_ITEM_KEY),
            F.col("rating").cast("double"),
        )
        if not hot_keys.isEmpty():
            shard = bucket(F.ceil(F.col("size") / ROWS_PER_SHARD), other_key)
            self.hot_rows = materialize(
                lookup_join(df, hot_keys, key, "inner")
                .withColumn("shard", shard)
                .drop("size")
            )
            df = materialize(lookup_join(df, hot_keys, key, "left_anti"))
        row_count = df.count()
        self.blocks = Blocks(
            df, key, other_key, row_count, row_count * width / MAX_VALUES_PER_BLOCK
        )


def _partial_gram_matrix(matrix_col: str, width: int) -> Column:
    """Return X'X, flattened, for a column of flattened matrices X with `width` columns."""

    @F.arrow_udf("array<double>")
    def gram_matrix_udf(flattened: pa.Array) -> pa.Array:
        end_offsets = flattened.value_lengths().to_numpy().cumsum() // width
        matrices = np.split(
            flattened.flatten().to_numpy().reshape(-1, width), end_offsets[:-1]
        )
        gram_matrices = np.array([matrix.T @ matrix for matrix in matrices])
        return pa.ListArray.from_arrays(
            np.arange(len(matrices) + 1, dtype=np.int32) * width**2,
            gram_matrices.ravel(),
        )

    return gram_matrix_udf(matrix_col)


def _compute_gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the sum of the outer products of all vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (packing.lists_to_matrix(batch["vector"]) for batch in batches)
        total = sum((block.T @ block for block in blocks), np.zeros((width, width)))
        yield pa.record_batch({"sums": packing.matrix_to_lists(total.reshape(1, -1))})

    partial_sums = (
        vectors.select("vector")
        .mapInArrow(sum_partition, "sums array<double>")
        .collect()
    )
    return sum(
        (np.reshape(partial_sum, (width, width)) for (partial_sum,) in partial_sums),
        np.zeros((width, width)),
    )
