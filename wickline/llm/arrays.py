"""Ragged arrays in NumPy: flat values and ``offsets``, where segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# 2^64 divided by the golden ratio: an odd multiplier that spreads small integers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to ``0..n_buckets-1`` using their upper 32 bits, preserving order."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.asarray(counts, np.int64), out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike
) -> np.ndarray:
    """Sum each segment along the first axis. An empty segment sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def bounded_slices(sizes: ArrayLike, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment as raw bytes, which Spark transfers without per-element conversion."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into flat values and offsets."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
