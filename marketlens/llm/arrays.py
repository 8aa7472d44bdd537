"""Vectorised word splitting and hashing over Arrow batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 50 times as much memory as the input text.
BATCH_BYTES = 2**19


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_bounds(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a UTF-8 string or binary array. Nulls become empty rows."""
        filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binaries(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace: word i is `text.values[starts[i]:ends[i]]`."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        text = RaggedArray.of_bytes(texts)
        in_word = ~is_white_space(text.values)
        before = np.r_[False, in_word]
        after = np.r_[in_word, False]
        is_boundary = np.zeros(len(before), bool)
        is_boundary[text.bounds] = True
        return cls(
            text,
            np.flatnonzero(after & (is_boundary | ~before)),
            np.flatnonzero(before & (is_boundary | ~after)),
        )

    def hashes(self) -> RaggedArray:
        """Return one row of 64-bit word hashes per text. ASCII letters are lowercased before hashing."""
        data = self.text.values
        lowercased = data | (
            ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
        )
        return RaggedArray(
            hash_slices(lowercased, self.starts, self.ends),
            np.searchsorted(self.starts, self.text.bounds),
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def enumerate_rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - sizes_to_bounds(sizes)[row]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, reading 8-byte blocks. Slices must be non-empty."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )
    block_counts = (ends - starts + 7) // 8
    slice_idx, block_idx = enumerate_rows(block_counts)
    offsets = starts[slice_idx] + 8 * block_idx
    remaining_bytes = (ends[slice_idx] - offsets).astype(np.uint64)
    blocks = uint64_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes), sizes_to_bounds(block_counts)[:-1]
    )


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every shingle of `size` words, in order. A shorter, non-empty text yields one shingle of all its words."""
    row, _ = enumerate_rows(words.sizes)
    padded = np.zeros(len(row) + size * len(words.bounds), np.uint64)
    padded[np.arange(len(row)) + size * row] = words.values
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.sizes - size + 1, np.minimum(words.sizes, 1))
    row, position = enumerate_rows(counts)
    return RaggedArray(
        hashes[words.bounds[row] + size * row + position], sizes_to_bounds(counts)
    )


def unique_per_row(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    values = rows.values.copy()
    for start, end in zip(rows.bounds[:-1].tolist(), rows.bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.bounds] = True
    return RaggedArray(
        values[is_first[:-1]], sizes_to_bounds(is_first[:-1])[rows.bounds]
    )


def iter_row_ranges(
    sizes: np.ndarray, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row ranges whose sizes total about `target_size`, or more if a single row exceeds it."""
    starts = np.unique(sizes_to_bounds(sizes)[:-1] // target_size, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches containing about `target_bytes` bytes of `text`."""
    for batch in batches:
        for row_range in iter_row_ranges(
            RaggedArray.of_bytes(batch["text"]).sizes, target_bytes
        ):
            yield batch[row_range]
