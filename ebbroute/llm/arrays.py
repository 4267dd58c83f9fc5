"""NumPy and Arrow helpers for processing one bounded batch of texts within a task.

Variable-length rows are stored contiguously in a flat array. `offsets` has one more entry than
there are rows, and row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import ctypes
import struct
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 4 << 20

# Header for packed counts: the number of counts, then the byte sizes of the three sections.
_COUNTS_HEADER = "<4I"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.add.accumulate(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_compact_offsets(sizes: np.ndarray, start: int = 0) -> np.ndarray:
    """Convert row sizes to offsets from `start`, using the smallest signed dtype that fits."""
    offsets = np.empty(
        len(sizes) + 1, np.min_scalar_type(-1 - start - int(sizes.sum()))
    )
    offsets[0], offsets[1:] = start, sizes
    return offsets.cumsum(dtype=offsets.dtype, out=offsets)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast counts or indices to the smallest unsigned dtype that fits."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_boundary)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size, excluding the last row, is less than `limit`."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty chunks of whole rows with about `limit` bytes or list items in `column`."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for rows in iter_slices_by_size(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch[rows]
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # Freed NumPy arrays remain in the libc heap, which Arrow's memory pools do not release.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying `data`. Inverse of `texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their row offsets."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values if non_empty.all() else parts.values.filter(non_empty)
    return words, sizes_to_offsets(non_empty)[parts.offsets.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = pc.dictionary_encode(words)
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes.take(encoded.indices.to_numpy())


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair, using the SplitMix64 constants."""
    value = first * np.uint64(0x9E3779B97F4A7C15)
    value += np.asarray(second).astype(np.uint64, copy=False)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value ^= value >> np.uint64(shift)
        value *= np.uint64(factor)
    value ^= value >> np.uint64(31)
    return value


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, window_size: int) -> tuple:
    """Hash every sliding window within each row. Returns the hashes and window counts per row."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    window_hashes = hashes
    for shift in range(1, window_size):
        window_hashes = combine_hashes(window_hashes[:-1], hashes[shift:])
    return window_hashes[concat_ranges(offsets[:-1], counts)], counts


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of equal length and item size into one binary value for a shuffle.

    Values are split into byte planes, so near-constant bytes compress to almost nothing.
    """
    planes = [
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T
        for c in columns
    ]
    return zstandard.compress(b"".join(plane.copy().tobytes() for plane in planes), 1)


def unpack(packed: bytes, num_columns: int, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `pack` into a matrix with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes = planes.reshape(num_columns, np.dtype(dtype).itemsize, -1)
    return planes.transpose(0, 2, 1).copy().view(dtype).reshape(num_columns, -1)


def pack_tally(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Compress ascending 64-bit `keys` and their occurrence counts, `times`, like `pack`.

    Keys are delta-encoded, except for their two low bytes. Each byte plane is compressed as a
    separate block, since the planes range from constant to random.
    """
    columns = np.stack([keys, times], dtype=np.int64)
    columns[0, 1:] -= columns[0, :-1] >> 16 << 16
    planes = columns.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).reshape(16, -1)
    writer = zstandard.ZstdCompressor(1).compressobj(columns.nbytes)
    parts = []
    for plane in planes:
        parts += writer.compress(plane.tobytes()), writer.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, writer.flush()])


def unpack_tally(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of `pack_tally` into keys and counts."""
    keys, counts = unpack(packed, 2)
    keys[1:] += (keys[:-1] >> 16).cumsum() << 16
    return keys, counts


def pack_counts(counts: np.ndarray) -> bytes:
    """Compress counts that mostly fit in four bits and are similar to their neighbours.

    Each count is stored as a nibble. Counts of 15 or more are also stored as a byte, and counts
    of 255 or more are also stored at full width.
    """
    nibbles = np.zeros(len(counts) + len(counts) % 2, np.uint8)
    nibbles[: len(counts)] = np.minimum(counts, 15)
    overflow = counts.take(np.flatnonzero(nibbles == 15))
    parts = (
        pack(nibbles[0::2] << 4 | nibbles[1::2]),
        pack(np.minimum(overflow, 255).astype(np.uint8)),
        pack(overflow[overflow >= 255]),
    )
    return b"".join(
        [struct.pack(_COUNTS_HEADER, len(counts), *map(len, parts)), *parts]
    )


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_counts` into the smallest dtype that fits."""
    num_counts, *sizes = struct.unpack_from(_COUNTS_HEADER, packed)
    byte_ranges = pairwise(accumulate(sizes, initial=struct.calcsize(_COUNTS_HEADER)))
    (nibbles,), (overflow,), (full_width,) = (
        unpack(packed[start:stop], 1, dtype)
        for (start, stop), dtype in zip(byte_ranges, (np.uint8, np.uint8, np.int64))
    )
    counts = np.empty(2 * len(nibbles), np.min_scalar_type(full_width.max(initial=0)))
    counts[0::2], counts[1::2] = nibbles >> 4, nibbles & 15
    overflow_idx = np.flatnonzero(counts == 15)
    counts[overflow_idx] = overflow
    counts[overflow_idx[overflow == 255]] = full_width
    return counts[:num_counts]
