"""Exact token counts for a SentencePiece BPE model, computed by merging symbols without producing token ids."""

import heapq
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.batches import (
    BroadcastModel,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
)
from cowatch.llm.text import null_to_empty

# A task clears its cache of segment token counts once it has this many entries (about 50 MB).
MOST_REMEMBERED = 400_000
MAX_CACHED_SEGMENT_LENGTH = 64
# A heap entry packs a pair's rank, start offset and length into one integer. No piece is longer than 512.
RANK_SHIFT, START_SHIFT = 42, 10
START_MASK = (1 << (RANK_SHIFT - START_SHIFT)) - 1
LENGTH_MASK = (1 << START_SHIFT) - 1


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row, without a shuffle.

    Counts match the sentencepiece library, excluding BOS and EOS tokens. Null and empty texts have
    zero tokens. `model_path` is a local file containing a BPE model with byte fallback and no
    user-defined symbols; it only needs to exist on the driver.
    """
    counter = BroadcastModel(
        docs.sparkSession, SentencePieceCounter(Path(model_path).read_bytes())
    )
    size_columns = {
        "n_bytes": F.octet_length(null_to_empty("text")).cast("long"),
        "n_tokens": map_texts(SentencePieceCounter.count, counter, "bigint"),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def count_merges(symbols: str, ranks: dict[str, int]) -> int:
    """Count BPE merges, merging the lowest-ranked adjacent pair (leftmost first) until no pair has a rank.

    Symbols are identified by their start offset, and `prev_start` and `next_start` form a doubly
    linked list of the remaining ones. A heap entry is stale once its span no longer covers exactly
    two symbols. Links and entries are packed to save memory, because a run of one repeated character
    can't be split and may be as long as the whole text.
    """
    size, get_rank = len(symbols), ranks.get
    prev_start = array("i", range(-1, size))
    next_start = array("i", range(1, size + 2))
    heap = [
        rank << RANK_SHIFT | start << START_SHIFT | 2
        for start in range(size - 1)
        if (rank := get_rank(symbols[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        entry = heapq.heappop(heap)
        left = entry >> START_SHIFT & START_MASK
        right = next_start[left]
        end = left + (entry & LENGTH_MASK)
        if next_start[right] != end:
            continue
        next_start[left], prev_start[end], next_start[right] = end, left, size
        num_merges += 1
        if left > 0 and (rank := get_rank(symbols[prev_start[left] : end])) is not None:
            heapq.heappush(
                heap,
                rank << RANK_SHIFT
                | prev_start[left] << START_SHIFT
                | (end - prev_start[left]),
            )
        if (
            end < size
            and (rank := get_rank(symbols[left : next_start[end]])) is not None
        ):
            heapq.heappush(
                heap,
                rank << RANK_SHIFT | left << START_SHIFT | (next_start[end] - left),
            )
    return num_merges


class SentencePieceCounter:
    """Counts tokens segment by segment, splitting texts at boundaries that no vocabulary piece can cross."""

    def __init__(self, model_proto: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in normal_ids],
            return_inverse=True,
        )
        self.ranks = dict(zip(map(processor.id_to_piece, normal_ids), ranks.tolist()))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = (
            True  # Never split before a UTF-8 continuation byte.
        )
        for piece in self.ranks:
            piece_bytes = list(piece.encode())
            self.joinable[piece_bytes[:-1], piece_bytes[1:]] = True
        self.remembered: dict[bytes, int] = {}
        self._require_supported()

    def _require_supported(self) -> None:
        """Reject unsupported models by comparing our count with the library's on a sample of concatenated pieces."""
        sample_text = "".join(list(self.ranks)[::7]) + "\U000e0041\U000e0042"
        if self.count(pa.array([sample_text]))[0].as_py() != len(
            self.processor.encode(sample_text)
        ):
            raise ValueError(
                "only BPE models with byte fallback and no user-defined symbols are supported"
            )
        self.remembered.clear()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = [
            self.processor.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = flatten_to_bytes(pa.array(normalized, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        get_cached = self.remembered.get
        token_counts = [
            get_cached(segment) or self._count_segment(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        token_offsets = lengths_to_offsets(
            np.array(token_counts, np.int64)[segments.indices.to_numpy()]
        )
        return pa.array(np.diff(token_offsets[np.searchsorted(boundaries, offsets)]))

    def _count_segment(self, segment: bytes) -> int:
        characters = segment.decode()
        num_symbols = len(characters)
        if num_symbols < len(
            segment
        ):  # Byte fallback: an out-of-vocabulary character starts as one symbol per byte.
            num_symbols = sum(
                1 if char in self.ranks else len(char.encode()) for char in characters
            )
        num_tokens = num_symbols - count_merges(characters, self.ranks)
        if len(self.remembered) >= MOST_REMEMBERED:
            self.remembered.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
            self.remembered[segment] = num_tokens
        return num_tokens
