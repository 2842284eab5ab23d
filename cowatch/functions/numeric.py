"""Numeric column expressions for ratings, scores and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SCALE = 1e9


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null where it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def round_score(score: Column) -> Column:
    """Round `score` to nine decimals so that floating-point summation order doesn't affect tie-breaking."""
    return F.rint(score * SCORE_SCALE) / SCORE_SCALE


def safe_divide(value: Column, total: Column) -> Column:
    """Divide `value` by `total`, returning `value` unchanged where the total is below 1."""
    return F.when(total < 1, value).otherwise(value / total)


def jaccard(intersection: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    return intersection / (size_a + size_b - intersection)


def excess_overlap(
    intersection: Column, size_a: Column, size_b: Column, population: Column
) -> Column:
    """Return (observed - expected overlap) * population for two sets, as a double to avoid 64-bit overflow."""
    return intersection.cast("double") * population - size_a.cast("double") * size_b


def log_likelihood_ratio(
    intersection: Column, size_a: Column, size_b: Column, population: Column
) -> Column:
    """Return the G statistic for the 2x2 contingency table of two sets (Dunning, 1993).

    Every cell deviates from its expected count by the same absolute amount. Applying `log1p` to the relative
    deviation preserves precision in the "neither" cell, whose observed and expected counts are both very large.
    """
    excess = excess_overlap(intersection, size_a, size_b, population)
    complement_a = population - size_a
    complement_b = population - size_b

    def cell_term(
        observed: Column, row_sum: Column, column_sum: Column, deviation: Column
    ) -> Column:
        relative_deviation = deviation / (row_sum.cast("double") * column_sum)
        return F.when(observed > 0, observed * F.log1p(relative_deviation)).otherwise(
            0.0
        )

    both = cell_term(intersection, size_a, size_b, excess)
    neither = cell_term(
        complement_a - size_b + intersection, complement_a, complement_b, excess
    )
    only_a = cell_term(size_a - intersection, size_a, complement_b, -excess)
    only_b = cell_term(size_b - intersection, complement_a, size_b, -excess)
    return 2 * ((both + neither) + (only_a + only_b))


def bucket(num_buckets: Column, *keys: Column | str) -> Column:
    """Hash the keys into one of `num_buckets` buckets. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), num_buckets).cast("int")


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
