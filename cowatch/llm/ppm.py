"""Byte-level prediction by partial matching (PPM), with escape method C and exclusions (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into one integer with the last byte least significant.
Right-shifting an n-gram gives its context, and masking it gives the same byte with a shorter context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cowatch.llm.batches import flatten_to_bytes

MAX_ORDER = 6
GRAMS_PER_STEP = 1 << 19
# Each text is left-padded with newlines to provide its initial context.
PAD_BYTE = np.uint8(ord("\n"))


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram of every byte, in chunks of bounded size regardless of text length."""
    data, offsets = flatten_to_bytes(texts)
    for start in range(0, len(data), GRAMS_PER_STEP):
        end = min(start + GRAMS_PER_STEP, len(data))
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, end))
        )
        positions = np.arange(start, end) - offsets[text_indices]
        padded = np.pad(data[max(start - order, 0) : end], (max(order - start, 0), 0))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= np.where(
                positions >= lag, padded[order - lag : len(padded) - lag], PAD_BYTE
            )
        yield text_indices, ngrams


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries


class ContextLevel(NamedTuple):
    """Code lengths in bits for one context length: one per observed n-gram, and one per context for its escape."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model of one language, with one level per context length, starting at the empty context.

    After an escape, bytes observed in the longer context are excluded. With static counts, this
    scales all other probabilities by one factor per context, which is included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[ContextLevel] = []
        for context_length in range(order + 1):
            unique_ngrams, ngram_ids = np.unique(
                _truncate_ngrams(ngrams, context_length), return_inverse=True
            )
            contexts, context_ids = np.unique(unique_ngrams >> 8, return_inverse=True)
            ngram_counts = np.bincount(ngram_ids, counts)
            escape_counts = np.bincount(context_ids)
            totals = np.bincount(context_ids, ngram_counts) + escape_counts
            remaining_mass = 1 - np.bincount(
                context_ids, 2.0 ** -self.code_lengths(unique_ngrams)
            )
            escape_bits = np.log2(
                totals / escape_counts * remaining_mass.clip(min=1e-300)
            )
            self.levels.append(
                ContextLevel(
                    unique_ngrams,
                    np.log2(totals[context_ids] / ngram_counts),
                    contexts,
                    escape_bits,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits an arithmetic coder would need for the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for context_length, level in reversed(list(enumerate(self.levels))):
            truncated = _truncate_ngrams(ngrams[pending], context_length)
            indices, found = _search_sorted(level.grams, truncated)
            bits[pending[found]] += level.bits[indices[found]]
            pending = pending[~found]
            indices, escaped = _search_sorted(level.contexts, truncated[~found] >> 8)
            bits[pending[escaped]] += level.escape_bits[indices[escaped]]
        bits[pending] += 8
        return bits
