"""Pre-tokenization and merge routines shared by byte-level BPE tokenizers."""

import heapq
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slipgauge.llm.support.texts import (
    SPACE,
    TextSegments,
    TextBuffer,
    factorize,
    concat_ranges,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contraction suffixes that the pattern splits off after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Python treats these four separators as whitespace, but Unicode, and therefore the pattern, does not.
_NON_WHITESPACE_CONTROLS = "\x1c\x1d\x1e\x1f"
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def pretokenize(texts: TextBuffer) -> TextSegments:
    """Split texts into matches of :data:`SPLIT_PATTERN` by comparing the classes of adjacent characters."""
    data = texts.mapped()
    char_classes = _classify_bytes(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.bounds] = True

    is_token_start = is_text_start.copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    is_token_start[1:-1] |= class_changes & (data[:-1] != SPACE)

    # Split the last whitespace character before a word from its run: a space becomes the word's prefix, and any other
    # whitespace character becomes its own pre-token.
    last_whitespace = np.flatnonzero(
        class_changes & (char_classes[:-1] == _BLANK) & ~is_text_start[1:-1]
    )
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_token_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    starts = np.flatnonzero(is_token_start)
    return TextSegments(texts.data, starts, np.searchsorted(starts, texts.bounds))


def _classify_bytes(texts: TextBuffer) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    data = texts.mapped()
    char_classes = texts.mapped(
        _classify_characters([chr(code) for code in range(128)]).tobytes() + bytes(128)
    ).copy()
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    encodings = data.take(lead_positions[:, None] + np.arange(4), mode="clip") * (
        np.arange(4) < widths[:, None]
    )
    indices, uniques = factorize(encodings.view("<u4").ravel())
    characters = [
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in uniques.to_pylist()
    ]
    char_classes.put(
        concat_ranges(lead_positions, widths),
        np.repeat(_classify_characters(characters)[indices], widths),
        mode="clip",
    )
    return char_classes


def _classify_characters(characters: list[str]) -> np.ndarray:
    column = pa.array(characters, pa.string())
    is_whitespace = np.array(
        [
            char.isspace() and char not in _NON_WHITESPACE_CONTROLS
            for char in characters
        ],
        bool,
    )
    conditions = [
        np.asarray(pc.utf8_is_alpha(column)),
        np.asarray(pc.utf8_is_numeric(column)),
        is_whitespace,
    ]
    return np.select(conditions, [_LETTER, _NUMBER, _BLANK], _OTHER).astype(np.uint8)


def bpe_merge(
    word: bytes, get_rank: Callable[[bytes, bytes], int | None]
) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies. Uses a heap for O(n log n)."""
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    is_boundary, heap = [True] * (size + 1), []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := next_start[start]) < size:
            end = next_start[middle]
            if (rank := get_rank(word[start:middle], word[middle:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for position in range(size):
        push_candidate(position)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if is_boundary[start] and is_boundary[middle] and is_boundary[end]:
            is_boundary[middle], next_start[start], prev_start[end] = False, end, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        word[start:end]
        for start, end in pairwise(
            offset for offset in range(size + 1) if is_boundary[offset]
        )
    ]
