"""Small numpy tools for the ragged batches that tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CACHE_LINE_BYTES = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for each pair."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the runs that `bounds` cuts the last axis into. An empty run sums to 0."""
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype or values.dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[..., filled] = np.add.reduceat(
        values, bounds[:-1][filled], axis=-1, dtype=dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """A copy that starts on a cache line, so that a row read at random touches as few lines as it can."""
    room = np.empty(values.nbytes + CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        values.shape, values.dtype, room, -room.ctypes.data % CACHE_LINE_BYTES
    )
    copy[...] = values
    return copy


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the bounds of each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of `data` as one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the lowest node of its connected component."""
    lowest = np.arange(len(linked))
    waiting = linked.any(axis=1)
    for root in np.flatnonzero(waiting):
        frontier = [root] if waiting[root] else []
        while len(frontier):
            lowest[frontier], waiting[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & waiting)
    return lowest
