"""Compact binary encodings for numeric arrays that are shuffled many times.

Spark uses eight bytes per number. Here integers are encoded as varints, with one byte per seven significant bits.
These helpers run on executors, on Arrow batches.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Represents null. As a double it is a NaN that arithmetic never produces, and as a count it overflows any sum.
NULL_SENTINEL = 2**63 - 1
# Bytes per element of a packed vector, which preserves twelve significant digits of the largest element.
VECTOR_BYTES = 5

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows of the given sizes into consecutive slices that each total about `target_size`."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a stream of record batches into tables of `batch_size` rows. The last one may be smaller."""
    buffered, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffered, batch[:remaining]])
            batch = batch[remaining:]
            buffered = []
            remaining = batch_size
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.Table.from_batches(buffered)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    array = array.cast(pa.binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of 64-bit integers as one binary value of zigzag varints. A byte's top bit marks continuation."""
    remaining = ((values << 1) ^ (values >> 63)).view(np.uint64)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= np.uint64(1 << bits)
    byte_offsets = np.append(0, byte_lengths.cumsum(dtype=np.int64))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> np.uint64(7)
    return _to_binary_array(data, byte_offsets[offsets])


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints` into the original values and offsets."""
    data, byte_offsets = _from_binary_array(packed)
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.uint64)
    byte_lengths = np.diff(last_positions, prepend=-1)
    pending = np.flatnonzero(byte_lengths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (values[pending] << np.uint64(7)) | (
            data[last_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[byte_lengths[pending] > bytes_read]
    signed = (values >> np.uint64(1)).view(np.int64) ^ -(values.view(np.int64) & 1)
    return signed, np.searchsorted(last_positions, byte_offsets)


def pack_lists(*lists: pa.Array) -> pa.Array:
    """Losslessly encode each row's equal-length lists of bigints or doubles as one binary value.

    Entries are sorted by the last list and then by the first, and delta-encoded.
    Each value starts with a bitmask of the lists that are stored as raw double bits instead of integers.
    """
    sizes = lists[0].value_lengths().to_numpy().astype(np.int64)
    columns, raw_bits_mask = [], 0
    for i, entries in enumerate(array.flatten() for array in lists):
        values = entries.fill_null(0).to_numpy()
        if values.dtype.kind == "f":
            int_values = np.where(np.abs(values) < 2**53, values, 0).astype(np.int64)
            values = values.view(np.int64)
            if np.array_equal(int_values.astype(float).view(np.int64), values):
                values = int_values
            else:
                raw_bits_mask |= 1 << i
        columns.append(
            np.where(entries.is_null(), NULL_SENTINEL, values)
            if entries.null_count
            else values
        )
    order = np.lexsort(
        (columns[0], columns[-1], np.repeat(np.arange(len(sizes)), sizes))
    )
    offsets = np.append(0, (1 + sizes * len(lists)).cumsum())
    payload = np.full(offsets[-1], raw_bits_mask, np.int64)
    row_starts = (sizes.cumsum() - sizes)[sizes > 0]
    for i, values in enumerate(column[order] for column in columns):
        deltas = np.diff(values, prepend=0)
        deltas[row_starts] = values[row_starts]
        payload[expand_ranges(offsets[:-1] + 1 + i * sizes, sizes)] = deltas
    return _encode_varints(payload, offsets)


def unpack_lists(
    packed: pa.Array, dtypes: Sequence[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode packed lists of the given Spark types into lengths and entries. Nulls have the bits of `NULL_SENTINEL`."""
    payload, offsets = _decode_varints(packed)
    sizes = (np.diff(offsets) - 1) // len(dtypes)
    raw_bits_masks = payload[offsets[:-1]]
    prefix_sums = payload.cumsum()
    columns = []
    for i, dtype in enumerate(dtypes):
        base_positions = offsets[:-1] + i * sizes
        values = prefix_sums[expand_ranges(base_positions + 1, sizes)] - np.repeat(
            prefix_sums[base_positions], sizes
        )
        if dtype == "double":
            values = np.where(
                np.repeat(raw_bits_masks >> i & 1, sizes) | (values == NULL_SENTINEL),
                values.view(float),
                values,
            )
        columns.append(values)
    return sizes, columns


def pack_vectors(vectors: np.ndarray, integral: bool = False) -> pa.Array:
    """Encode the rows of a finite matrix: losslessly if `integral`, and otherwise quantized with a per-row scale."""
    if integral:
        return _encode_varints(
            vectors.astype(np.int64).ravel(),
            np.arange(len(vectors) + 1) * vectors.shape[1],
        )
    bits = 8 * VECTOR_BYTES - 1
    shift = bits - np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    payload = np.hstack(
        [shift, np.rint(np.ldexp(vectors, shift)).clip(max=2**bits - 1)]
    ).astype("<i8")
    data = payload.ravel().view(np.uint8).reshape(-1, 8)[:, :VECTOR_BYTES].ravel()
    return _to_binary_array(
        data, np.arange(len(payload) + 1) * payload.shape[1] * VECTOR_BYTES
    )


def unpack_vectors(packed: pa.Array, integral: bool = False) -> np.ndarray:
    """Decode packed vectors into the rows of a matrix."""
    if integral:
        return _decode_varints(packed)[0].reshape(len(packed), -1).astype(float)
    data = np.pad(
        _from_binary_array(packed)[0].reshape(-1, VECTOR_BYTES),
        ((0, 0), (8 - VECTOR_BYTES, 0)),
    )
    payload = (data.view("<i8") >> 8 * (8 - VECTOR_BYTES)).reshape(len(packed), -1)
    return np.ldexp(payload[:, 1:].astype(float), -payload[:, :1].astype(np.int32))


def lists_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
