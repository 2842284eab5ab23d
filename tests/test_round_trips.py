"""Tests for the packed vectors exchanged in blocks between items and users."""

import numpy as np
import pytest
from cowatch.operators import packing
from tests.support import to_sorted_tuples


def test_vector_packing_preserves_integers_exactly_and_floats_to_twelve_digits():
    vectors = np.array(
        [
            [0, 0, 0],
            [2**52 + 1, -1, 0],
            [1e-200, -3e-201, 0],
            [0.1, 1e5, -7],
            [1e300, 3e299, 0],
        ]
    )
    restored = packing.unpack_vectors(packing.pack_vectors(vectors))
    assert np.array_equal(
        packing.unpack_vectors(packing.pack_vectors(vectors[:2], True), True),
        vectors[:2],
    )
    assert (
        np.abs(restored - vectors) <= 2e-12 * np.abs(vectors).max(axis=1, keepdims=True)
    ).all()
