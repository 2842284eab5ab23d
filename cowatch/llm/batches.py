"""Helpers for processing Arrow batches of text on executors, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cowatch.llm.text import null_to_empty

# The intermediate arrays built from a chunk are a few dozen times its size.
CHUNK_BYTES = 1 << 20


class BroadcastModel[T]:
    """A model of bounded size that is broadcast once to each executor. Each task deserializes its own copy."""

    def __init__(self, spark: SparkSession, model: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> T:
        return cloudpickle.loads(self._pickled.value)

    def close(self) -> None:
        """Destroy the broadcast variable. Call this only when no job will use the model again."""
        self._pickled.destroy()


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Split non-null texts into contiguous chunks of at most `CHUNK_BYTES` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (sizes.cumsum() - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def map_texts[T](
    function: Callable[[T, pa.Array], pa.Array],
    model: BroadcastModel[T],
    return_type: str,
) -> Column:
    """Apply `function(model, texts)` to the `text` column as an Arrow UDF that returns `return_type`."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                yield function(model.value, chunk)

    return map_batches(null_to_empty("text"))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class TokenizedWords(NamedTuple):
    """Flattened, dictionary-encoded words: `codes` indexes into `distinct`, and `lengths` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> TokenizedWords:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    lengths = np.bincount(
        tokens.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    return TokenizedWords(words.dictionary, words.indices.to_numpy(), lengths)
