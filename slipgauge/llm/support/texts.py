"""Flat array representations of text blocks for vectorized processing in Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
_BLOCK_BYTES = 1 << 20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column. Nulls become empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def lowered(self) -> TextBuffer:
        """Return the texts with A-Z lowercased and all other characters unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def mapped(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, optionally mapped through a 256-byte translation table."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def words(self) -> TextSegments:
        """Split on ASCII whitespace. Each word keeps one trailing space, so a run of words is a contiguous slice."""
        padded = np.insert(self.mapped(_WHITESPACE_TO_SPACE), self.bounds[1:], SPACE)
        in_word = padded != SPACE
        prev_in_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(prev_in_word & ~in_word)
        bounds = np.searchsorted(word_ends, self.bounds + np.arange(len(self.bounds)))
        return TextSegments.of_spaced_words(
            padded[in_word | prev_in_word].tobytes()
        )._replace(bounds=bounds)


class TextSegments(NamedTuple):
    """Segmented texts: segment ``j`` is ``data[starts[j]:starts[j + 1]]``; ``bounds[i]`` is text ``i``'s first one."""

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_spaced_words(cls, data: bytes) -> TextSegments:
        """Split a single text into words, assuming each word is followed by exactly one space."""
        starts = np.append(
            0, np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE) + 1
        )
        return cls(data, starts, np.array([0, len(starts) - 1]))

    def values(self) -> pa.Array:
        """Return the segments as a zero-copy binary array."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def runs(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each range of consecutive segments. End indices are exclusive."""
        return extract_slices(
            self.data, self.starts[start_indices], self.starts[end_indices]
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for start, end in iter_block_ranges(batch["text"], block_bytes):
            yield batch.slice(start, end - start)


def iter_block_ranges(
    column: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield non-empty row ranges that each cover about ``block_bytes`` bytes of a text column."""
    _, offsets, _ = (values := column.cast(pa.large_binary())).buffers()
    starts = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values)
    ]
    return pairwise([*find_run_starts(starts // block_bytes).tolist(), len(values)])


def extract_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the given slices of ``data``, which may overlap."""
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning an integer code per value and the unique values in code order."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def find_run_slices(column: np.ndarray) -> list[slice]:
    """Return one slice for each run of equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(column).tolist(), len(column)])
    ]


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` integers, in O(log window_size) passes."""
    hashes = _mix_bits(values.astype(np.uint64) + _HASH_MULTIPLIER)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = _mix_bits(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        covered += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 31)) * _HASH_MULTIPLIER
