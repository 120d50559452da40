"""Build and deduplicate super-k-mers: runs of consecutive word windows that share a minimizer.

A window's minimizer is its word n-gram with the smallest hash. This module contains the task-local steps of
:mod:`slipgauge.llm.substring_dedup`, which run before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from slipgauge.llm.support.texts import (
    TextSegments,
    TextBuffer,
    sizes_to_offsets,
    factorize,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_slices,
    find_run_starts,
    rolling_hashes,
)

PACKET_SCHEMA = "bucket int, places binary, strings binary"

_LOCATION_DTYPE = np.dtype(
    [("doc", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("bucket", "<i4")]
)
_EXCLUDED_HASH = np.uint64(2**64 - 1)


class Runs(NamedTuple):
    """The location and text of each run. An empty string marks a known duplicate."""

    places: np.ndarray = np.empty(0, _LOCATION_DTYPE)
    strings: np.ndarray = np.empty(0, object)

    @classmethod
    def joined(cls, parts: Iterable[Runs]) -> Runs:
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def unpacked(cls, packets: pa.RecordBatch) -> Runs:
        """Deserialize runs from rows produced by :meth:`MinimizerPartitioner.packets`."""
        decompress = zstandard.ZstdDecompressor().decompress
        locations = np.frombuffer(
            b"".join(decompress(packet.as_buffer()) for packet in packets["places"]),
            _LOCATION_DTYPE,
        )
        strings = [
            run
            for packet in packets["strings"]
            for run in decompress(packet.as_buffer()).split(b"\n")
        ]
        return cls(locations, np.array(strings, object))

    def size(self) -> int:
        """Return the size of the runs in bytes."""
        return sum(map(len, self.strings)) + self.places.nbytes

    def take(self, indices: np.ndarray) -> Runs:
        return Runs(self.places[indices], self.strings[indices])

    def settled(self) -> tuple[Runs, np.ndarray]:
        """Deduplicate whole runs, returning the first occurrence of each string and the locations of duplicates."""
        runs = self.take(np.lexsort((self.places["start"], self.places["doc"])))
        first_indices = np.fromiter(
            map({}.setdefault, runs.strings, count()), np.int64, len(runs.strings)
        )
        is_known_duplicate = ~runs.strings.astype(bool)
        is_duplicate = is_known_duplicate | (runs.places != runs.places[first_indices])
        return (
            runs.take(
                ~is_known_duplicate & (first_indices == np.arange(len(first_indices)))
            ),
            runs.places[is_duplicate],
        )

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return the locations of duplicate windows, excluding first occurrences, by sorting windows on their words."""
        if not len(self.places):
            return self.places
        codes, _ = factorize(
            TextSegments.of_spaced_words(b"".join(self.strings)).values()
        )
        window_counts = self.places["windows"]
        run_offsets = sizes_to_offsets(window_counts + window - 1)[:-1]
        positions = concat_ranges(run_offsets, window_counts)
        run_ids = offsets_to_segment_ids(sizes_to_offsets(window_counts))

        # A window with a unique hash cannot be a duplicate, so only the few remaining candidates need sorting.
        hash_codes, _ = factorize(rolling_hashes(codes, window)[positions])
        is_candidate = np.bincount(hash_codes)[hash_codes] > 1
        positions = positions[is_candidate]
        run_ids = run_ids[is_candidate]
        locations = self.places[run_ids]
        locations["start"] += positions - run_offsets[run_ids]
        locations["windows"] = 1

        window_codes = np.lib.stride_tricks.sliding_window_view(codes, window)[
            positions
        ]
        _, group_ids = np.unique(
            window_codes.view(f"V{window_codes.itemsize * window}").ravel(),
            return_inverse=True,
        )
        order = np.lexsort((locations["start"], locations["doc"], group_ids))
        first_indices = order[find_run_starts(group_ids[order])]
        return locations[locations != locations[first_indices[group_ids]]]


class MinimizerPartitioner(NamedTuple):
    """Assign each window to a bucket based only on the window's words.

    Minimizer candidates are n-grams of ``sequence`` words, excluding those whose hash is in ``barred``. A window with
    no eligible candidate falls back to its own hash.
    """

    window: int
    sequence: int
    buckets: int
    barred: np.ndarray

    def runs(self, block: pa.RecordBatch) -> Runs:
        """Split each ``text``, which starts at word ``first_word`` of document ``id``, into maximal runs."""
        words = TextBuffer.of(block["text"]).words()
        window_counts = np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        text_ids = offsets_to_segment_ids(sizes_to_offsets(window_counts))
        minimizers = self._minimisers(hash_words(words))[starts]

        run_starts = find_run_starts(text_ids, minimizers)
        locations = np.empty(len(run_starts), _LOCATION_DTYPE)
        locations["doc"] = block["id"].to_numpy()[text_ids[run_starts]]
        locations["start"] = (
            starts[run_starts]
            + (block["first_word"].to_numpy() - words.bounds[:-1])[text_ids[run_starts]]
        )
        locations["windows"] = np.diff(run_starts, append=len(starts))
        locations["bucket"] = self._bucket_of(minimizers[run_starts])
        strings = words.runs(
            starts[run_starts],
            starts[run_starts] + locations["windows"] + self.window - 1,
        )
        return Runs(locations, np.array(strings, object))

    def packets(self, runs: Runs) -> pa.RecordBatch:
        """Serialize runs into one compressed :data:`PACKET_SCHEMA` row per bucket.

        Known duplicates are included without their text and are partitioned by document.
        """
        unique_runs, duplicates = runs.settled()
        duplicates["bucket"] = self._bucket_of(duplicates["doc"])
        runs = Runs.joined(
            [unique_runs, Runs(duplicates, np.full(len(duplicates), b"", object))]
        )
        locations, strings = runs.take(np.argsort(runs.places["bucket"], kind="stable"))
        bucket_slices = find_run_slices(locations["bucket"])
        compress = zstandard.ZstdCompressor(level=2).compress
        packed_locations = pa.array(
            [compress(locations[rows].tobytes()) for rows in bucket_slices], pa.binary()
        )
        packed_strings = pa.array(
            [compress(b"\n".join(strings[rows])) for rows in bucket_slices], pa.binary()
        )
        columns = [np.unique(locations["bucket"]), packed_locations, packed_strings]
        return pa.record_batch(columns, ["bucket", "places", "strings"])

    def _minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        min_hashes = rolling_hashes(word_hashes, self.sequence)
        min_hashes[np.isin(min_hashes, self.barred)] = _EXCLUDED_HASH
        covered = 1
        width = self.window - self.sequence + 1
        while covered < width:
            step = min(covered, width - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        if (needs_fallback := min_hashes == _EXCLUDED_HASH).any():
            min_hashes[needs_fallback] = rolling_hashes(word_hashes, self.window)[
                needs_fallback
            ]
        return min_hashes

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (rolling_hashes(keys, 1) >> 16) % self.buckets


def hash_words(words: TextSegments) -> np.ndarray:
    """Hash each word deterministically, so that hashes are consistent across tasks."""
    codes, uniques = factorize(words.values())
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(uniques)), np.uint64, len(uniques)
    )[codes]
