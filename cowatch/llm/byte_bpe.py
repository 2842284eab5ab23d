"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cowatch.llm.batches import BroadcastModel, to_list_array, map_texts

# Pre-tokenization pattern of the 50k vocabularies: contractions, words, numbers, punctuation and whitespace.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Splitting where whitespace follows non-whitespace is safe: no pre-token crosses that boundary or depends on text past it.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t-\r]")
PART_CHARS = 1 << 15
TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(docs: DataFrame, ranks_path: str, packed: bool = False) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row, without a shuffle.

    `token_ids` is an integer array or, with `packed`, a binary value of little-endian uint32s, the
    layout that training data loaders memory-map. No special tokens are used. Null and empty texts
    produce no tokens. `ranks_path` is a local file that only needs to exist on the driver.
    """
    codec = BroadcastModel(docs.sparkSession, BpeCodec(ranks_path))
    if packed:
        token_ids = map_texts(BpeCodec.packed_ids, codec, "binary")
        n_tokens = F.length("token_ids") / TOKEN_ID_DTYPE.itemsize
    else:
        token_ids = map_texts(BpeCodec.listed_ids, codec, "array<int>")
        n_tokens = F.size("token_ids")
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", n_tokens.cast("long")
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids`, in either format produced by `encode`, into a binary `decoded` column.

    The output is binary because a slice of token ids may end in the middle of a character. Null
    `token_ids` decode to null, and an out-of-vocabulary id fails the job.
    """
    codec = BroadcastModel(df.sparkSession, BpeCodec(ranks_path))
    is_packed = isinstance(df.schema["token_ids"].dataType, BinaryType)

    def to_id_list(ids: pa.Scalar) -> list[int]:
        return (
            np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE)
            if is_packed
            else ids.values.to_numpy()
        ).tolist()

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_bytes = codec.value.splitting.decode_bytes
        for batch in batches:
            yield pa.array(
                [
                    decode_bytes(to_id_list(ids)) if ids.is_valid else None
                    for ids in batch
                ],
                pa.binary(),
            )

    return df.withColumn("decoded", decode_batches("token_ids"))


def split_into_chunks(text: str) -> Iterator[str]:
    """Split a text into chunks of about `PART_CHARS` characters, at boundaries that don't affect tokenization."""
    start = 0
    while boundary := SAFE_SPLIT_PATTERN.search(text, start + PART_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BpeCodec:
    """BPE merge ranks loaded from a file, with tiktoken encodings built lazily in each task."""

    def __init__(self, ranks_path: str):
        entries = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _encode_part(self, part: str) -> list[int]:
        if len(part) <= 8 * PART_CHARS:
            return self.splitting.encode_ordinary(part)
        # tiktoken's regex engine overflows its stack on very long runs, so pre-tokenize oversized chunks here.
        return [
            token
            for match in regex.finditer(PRETOKENIZE_PATTERN, part)
            for token in self.unsplit.encode_ordinary(match[0])
        ]

    def _ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts.cast(pa.large_binary()).to_pylist():
            chunks = split_into_chunks(text.decode(errors="replace"))
            yield np.concatenate(
                [np.array(self._encode_part(chunk), TOKEN_ID_DTYPE) for chunk in chunks]
            )

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in self._ids(texts)], pa.binary())

    def listed_ids(self, texts: pa.Array) -> pa.Array:
        ids_per_text = list(self._ids(texts))
        return to_list_array(
            np.concatenate(ids_per_text).astype(np.int32),
            [len(ids) for ids in ids_per_text],
        )
