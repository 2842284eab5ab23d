"""Top eigenpairs of the co-occurrence matrix, computed with the block method LOBPCG (Knyazev, 2001).

The matrix B = A'A is never materialized: multiplying by it is one pass from items to users and back.
The vectors stay distributed in a table with one row per item. Only their inner products, a small
matrix whose size doesn't depend on the data, are collected to the driver.

An approximate residual works just as well as a search direction, so new directions are quantized to
small integers. They and their products with B then take few bytes, and the multiplication is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.vectors import random_vector
from cowatch.operators.blocks import RoundTrips
from cowatch.operators.events import count_by_key
from cowatch.runtime import materialize, replace_checkpoint

# Extra directions speed up convergence when eigenvalues are clustered.
OVERSAMPLING_DIMS = 14
# Eigenvalues below this fraction of the largest are treated as zero.
NEGLIGIBLE_THRESHOLD = 1e-6
# Linear combinations of the search directions with a squared norm below this are treated as rounding noise.
LINEAR_DEPENDENCE_TOLERANCE = 1e-9
# Before rounding, each new direction is scaled so that its entries have this root mean square.
QUANTIZATION_SCALE = 64


class Spectrum(NamedTuple):
    """Eigenvalues in descending order, and (item_id, coordinates) in the corresponding orthonormal eigenvectors."""

    eigenvalues: list[float]
    items: DataFrame


def compute_top_eigenpairs(
    views: DataFrame, k: int = 10, tolerance: float = 1e-8, max_iterations: int = 300
) -> Spectrum:
    """Return up to `k` eigenpairs of the item co-occurrence matrix, given distinct user-item pairs.

    Iteration stops once the relative change in every eigenvalue is within `tolerance`.
    """
    width = k + OVERSAMPLING_DIMS
    empty_array = F.array().cast("array<double>")
    items = materialize(count_by_key(views, "item_id", "viewers"))
    item_count = items.count()
    if item_count == 0:
        return Spectrum([], items.select("item_id", empty_array.alias("coordinates")))

    # Top eigenvectors tend to concentrate on popular items, so weighting the initial vectors by popularity saves iterations.
    initial_scale = QUANTIZATION_SCALE * F.sqrt("viewers")
    initial_directions = F.transform(
        random_vector(F.col("item_id"), width, seed=0),
        lambda value: F.rint(value * initial_scale),
    )
    prev_eigenvalues = np.zeros(width)
    state = items.withColumns(
        {"kept": empty_array, "kept_image": empty_array, "fresh": initial_directions}
    )
    subspace = state
    round_trips = RoundTrips(views, width, whole=True)
    for _ in range(max_iterations):
        products = round_trips.sums(
            state.select("item_id", F.col("fresh").alias("vector"))
        ).toDF("item_id", "fresh_image")
        combined_row = F.concat("kept", "fresh", "kept_image", "fresh_image").alias(
            "row"
        )
        subspace = replace_checkpoint(
            subspace,
            state.join(products.hint("merge"), "item_id").select(
                "item_id", combined_row
            ),
        )

        eigenvalues, coefficients = _rayleigh_ritz(
            _compute_inner_products(subspace), width
        )
        rank = int((eigenvalues[:k] >= NEGLIGIBLE_THRESHOLD * eigenvalues[0]).sum())
        if np.allclose(
            eigenvalues[:rank],
            prev_eigenvalues[:rank],
            rtol=tolerance,
            atol=1e-13 * eigenvalues[0],
        ):
            coordinates = _multiply_row(
                np.vstack([coefficients, np.zeros_like(coefficients)])[:, :rank]
            )
            return Spectrum(
                eigenvalues[:rank].tolist(),
                subspace.select("item_id", coordinates.alias("coordinates")),
            )
        prev_eigenvalues = eigenvalues
        state = _update_search_space(subspace, eigenvalues, coefficients)
    raise RuntimeError(f"the eigenvalues did not settle within {max_iterations} steps")


def _compute_inner_products(subspace: DataFrame) -> np.ndarray:
    """Return S'[S, BS] for a table whose rows are those of [S, BS]."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        total = np.ravel(
            sum((block[:, : block.shape[1] // 2].T @ block for block in blocks), 0.0)
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total})

    partial_sums = subspace.select("row").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    return cells.reshape(round((cells.size / 2) ** 0.5), -1)


def _rayleigh_ritz(
    inner_products: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `width` Ritz values of the search subspace and the coefficients of their Ritz vectors.

    If the subspace has fewer dimensions, as with a tiny catalogue, the results are zero-padded.
    """
    gram, projected = np.hsplit(inner_products, 2)
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = gram_eigenvalues > LINEAR_DEPENDENCE_TOLERANCE
    basis = (
        scale[:, None]
        * gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ (projected + projected.T) @ basis / 2
    )
    eigenvalues = eigenvalues[::-1][:width]
    coefficients = (basis @ eigenvectors)[:, ::-1][:, :width]
    padding = width - len(eigenvalues)
    return np.pad(eigenvalues, (0, padding)), np.pad(
        coefficients, ((0, 0), (0, padding))
    )


def _update_search_space(
    subspace: DataFrame, eigenvalues: np.ndarray, coefficients: np.ndarray
) -> DataFrame:
    """Keep the Ritz vectors and their last update step, and use their residuals as the next search directions."""
    width = len(eigenvalues)
    step_coefficients = np.vstack([np.zeros((width, width)), coefficients[width:]])
    retained = np.hstack([coefficients, step_coefficients])
    zeros = np.zeros_like(retained)
    residuals = np.vstack([-coefficients * eigenvalues, coefficients])
    mean_squares = (F.avg(F.col("residual")[i] ** 2) for i in range(width))
    rms = np.sqrt(
        subspace.select(_multiply_row(residuals).alias("residual"))
        .agg(*mean_squares)
        .first()
    )
    scale = np.divide(QUANTIZATION_SCALE, rms, out=np.zeros(width), where=rms > 0)
    return subspace.select(
        "item_id",
        _multiply_row(np.vstack([retained, zeros])).alias("kept"),
        _multiply_row(np.vstack([zeros, retained])).alias("kept_image"),
        _multiply_row(residuals * scale, rounded=True).alias("fresh"),
    )


def _multiply_row(matrix: np.ndarray, rounded: bool = False) -> Column:
    """Multiply the `row` column by a small matrix, rounding the result to integers if `rounded` is set."""

    @F.arrow_udf("array<double>")
    def multiply_udf(rows: pa.Array) -> pa.Array:
        offsets = np.arange(len(rows) + 1) * matrix.shape[1]
        product = rows.flatten().to_numpy().reshape(len(rows), -1) @ matrix
        return pa.ListArray.from_arrays(
            offsets, (np.rint(product) if rounded else product).ravel()
        )

    return multiply_udf("row")
