"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa

_KARP_RABIN_BASE = 0x9E3779B97F4A7C15


def row_lengths(rows: Iterable[Sized]) -> np.ndarray:
    """Return the length of each row."""
    return np.fromiter(map(len, rows), np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its row offsets."""
    _, offset_buffer, data_buffer = (
        binary_array := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the 64-bit Karp-Rabin hash of each sliding window by repeatedly doubling the span."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < window_size:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_KARP_RABIN_BASE, span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_KARP_RABIN_BASE) + values[span:]
            span += 1
    return hashes
