"""NumPy implementation of a hashed maximum-entropy language model with a hierarchical softmax.

A symbol's probability is that of its class, times that of its subclass within the class, and so on
down to the symbol (Goodman, 2001). Each factor is a softmax over `FAN_OUT` children. Its logits are
a bias plus one row of weights per feature, found by hashing the feature together with the class.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Reserved symbol IDs: end of text and out-of-vocabulary word.
END, OTHER = 0, 1
FAN_OUT = 8
# Lookback offsets for each feature: the bigram, the trigram and two skip-grams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, CONTEXT_OFFSETS))
TOKENS_PER_STEP = 2048
# A weight row's learning rate is RATE / (its update count + PRIOR_VISITS). A uniform softmax has
# curvature 1 / FAN_OUT, so even perfectly correlated features take at most one Newton step combined.
RATE = FAN_OUT / len(CONTEXT_OFFSETS)
PRIOR_VISITS = 10.0
# Clip the features' total contribution to a logit to keep the softmax within float32 range.
MAX_UPDATE_STRENGTH = 25
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ClassTree(NamedTuple):
    """Each node's parent class and child index, plus class biases. Nodes are ordered symbols, classes, root."""

    parent: np.ndarray
    place: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Self:
        """Build a Huffman tree from symbol counts, so that frequent symbols have short paths.

        The biases are log relative frequencies, so with zero weights the model is a unigram model.
        """
        padded_counts = np.pad(counts, (0, (1 - len(counts)) % (FAN_OUT - 1)))
        n_classes = (len(padded_counts) - 1) // (FAN_OUT - 1)
        parent, child_index = np.zeros((2, len(padded_counts) + n_classes), np.int64)
        priors = np.zeros((n_classes, FAN_OUT))
        heap = sorted(zip(padded_counts.tolist(), range(len(padded_counts))))
        for class_id in range(n_classes):
            freqs, children = map(
                list, zip(*(heapq.heappop(heap) for _ in range(FAN_OUT)))
            )
            parent[children], child_index[children], priors[class_id] = (
                class_id,
                range(FAN_OUT),
                np.divide(freqs, sum(freqs)),
            )
            heapq.heappush(heap, (sum(freqs), len(padded_counts) + class_id))
        return cls(
            parent, child_index, np.log(priors.clip(min=1e-30)).astype(np.float32)
        )

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, class and child index for every edge on each symbol's path to the root."""
        token_indices = np.arange(len(symbols))
        nodes = symbols
        levels = []
        while len(nodes):
            classes = self.parent[nodes]
            levels.append((token_indices, classes, self.place[nodes]))
            non_root = np.flatnonzero(classes < len(self.bias) - 1)
            token_indices = token_indices[non_root]
            nodes = classes[non_root] + (len(self.parent) - len(self.bias))
        return tuple(map(np.concatenate, zip(*levels)))


class ForwardPass(NamedTuple):
    """Mini-batch outputs per tree edge: token index, weight rows by feature, probabilities and flat target index."""

    tokens: np.ndarray
    rows: np.ndarray
    chances: np.ndarray
    taken: np.ndarray


@dataclass
class MaxEntModel:
    """Model state: the class tree, the hashed weight table and per-row update counts."""

    tree: ClassTree
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def unigram(cls, counts: np.ndarray, table_bits: int) -> Self:
        n_rows = 1 << table_bits
        return cls(
            ClassTree.of(counts),
            np.zeros((n_rows, FAN_OUT), np.float32),
            np.full(n_rows, PRIOR_VISITS),
        )

    def log10_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol in a sequence of complete, `END`-terminated texts."""
        log_probs = np.zeros(len(symbols))
        for batch in self._steps(symbols):
            np.add.at(
                log_probs,
                batch.tokens,
                np.log10(batch.chances.ravel()[batch.taken], dtype=np.float64),
            )
        return log_probs

    def learn(self, symbols: np.ndarray) -> None:
        """Train on complete texts by mini-batch gradient ascent on the log-likelihood."""
        # Unpickled arrays have their own dtype objects, which make `np.add.at` ten times slower.
        weights = self.weights.view(np.float32)
        update_counts = self.visits.view(np.float64)
        for batch in self._steps(symbols):
            gradient = -batch.chances
            gradient.ravel()[batch.taken] += 1
            np.add.at(update_counts, batch.rows.ravel(), 1.0)
            learning_rates = (RATE / update_counts[batch.rows]).astype(np.float32)
            for child_index, child_gradient in enumerate(gradient.T.copy()):
                np.add.at(
                    weights[:, child_index],
                    batch.rows.ravel(),
                    (learning_rates * child_gradient).ravel(),
                )

    def _steps(self, symbols: np.ndarray) -> Iterator[ForwardPass]:
        padded = np.pad(symbols, (CONTEXT_LENGTH, 0), constant_values=END)
        hash_shift = np.uint64(65 - len(self.weights).bit_length())
        for start in range(0, len(symbols), TOKENS_PER_STEP):
            window = padded[start : start + CONTEXT_LENGTH + TOKENS_PER_STEP]
            token_indices, classes, child_indices = self.tree.choices(
                window[CONTEXT_LENGTH:]
            )
            keys = _hash_features(window).take(token_indices, axis=1) + classes.astype(
                np.uint64
            )
            rows = (keys * GOLDEN_RATIO >> hash_shift).view(np.int64)
            feature_logits = (
                self.weights.take(rows, axis=0)
                .sum(axis=0)
                .clip(-MAX_UPDATE_STRENGTH, MAX_UPDATE_STRENGTH)
            )
            exp_logits = np.exp(self.tree.bias.take(classes, axis=0) + feature_logits)
            probs = exp_logits / np.einsum("ij->i", exp_logits)[:, None]
            yield ForwardPass(
                start + token_indices,
                rows,
                probs,
                np.arange(len(child_indices)) * FAN_OUT + child_indices,
            )


def _hash_features(window: np.ndarray) -> np.ndarray:
    """Return (feature, symbol) hashes for the symbols after the first `CONTEXT_LENGTH`. Contexts stop at `END`."""
    history, in_text = {}, True
    for offset in range(1, CONTEXT_LENGTH + 1):
        history[offset] = np.where(
            in_text, window[CONTEXT_LENGTH - offset : -offset], END
        ).astype(np.uint64)
        in_text = history[offset] != END
    hashes = np.empty((len(CONTEXT_OFFSETS), len(window) - CONTEXT_LENGTH), np.uint64)
    for feature_id, (offsets, feature_hash) in enumerate(zip(CONTEXT_OFFSETS, hashes)):
        feature_hash[:] = (feature_id + 1) << 32
        for offset in offsets:
            feature_hash += history[offset]
            feature_hash *= GOLDEN_RATIO
            feature_hash ^= feature_hash >> np.uint64(29)
    return hashes
