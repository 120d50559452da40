"""Language-agnostic text statistics that distinguish prose from low-quality content.

Each is transformed to be approximately normal: a log transform for sizes, and an arcsine square root for ratios.
"""

import string

import numpy as np

from slipgauge.llm.support.texts import (
    TextSegments,
    TextBuffer,
    factorize,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
    rolling_hashes,
)

STATISTIC_NAMES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "plain_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)

_LOWER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _BLANK = range(6)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4


def compute_text_statistics(texts: TextBuffer) -> np.ndarray:
    """Return one row per full text, with columns in :data:`STATISTIC_NAMES` order. An empty text gives all zeros."""
    class_table = _build_byte_class_table()
    byte_classes = texts.mapped(class_table)
    n_bytes = np.diff(texts.bounds)
    words = texts.lowered().words()
    lines = _split_lines(texts)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    word_bytes = np.diff(words.starts) - 1
    last_byte_classes = np.frombuffer(words.data.translate(class_table), np.uint8)[
        words.starts[1:] - 2
    ]

    text_ids, (codes, _) = offsets_to_segment_ids(words.bounds), factorize(
        words.values()
    )
    repeated_words, top_word_repeats = _count_repeats(text_ids, codes, len(n_bytes))
    phrase_hashes = rolling_hashes(codes, _PHRASE_WORDS)
    valid_starts = np.flatnonzero(
        text_ids[: len(phrase_hashes)] == text_ids[_PHRASE_WORDS - 1 :]
    )
    repeated_phrases, _ = _count_repeats(
        text_ids[valid_starts], factorize(phrase_hashes[valid_starts])[0], len(n_bytes)
    )
    repeated_lines, _ = _count_repeats(
        offsets_to_segment_ids(lines.bounds), factorize(lines.values())[0], len(n_bytes)
    )

    stats = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(
            segment_sums(word_bytes, words.bounds) / np.maximum(n_words, 1)
        ),
        "line_length": np.log1p(n_words / np.maximum(n_lines, 1)),
        "short_words": _arcsine_ratio(
            segment_sums(word_bytes <= _SHORT_WORD_BYTES, words.bounds), n_words
        ),
        "plain_words": _arcsine_ratio(
            segment_sums(last_byte_classes == _LOWER, words.bounds), n_words
        ),
        "repeated_words": _arcsine_ratio(repeated_words, n_words),
        "commonest_word": _arcsine_ratio(top_word_repeats, n_words),
        "repeated_phrases": _arcsine_ratio(repeated_phrases, n_words),
        "repeated_lines": _arcsine_ratio(repeated_lines, n_lines),
    }
    for name, byte_class in {
        "capitals": _CAPITAL,
        "digits": _DIGIT,
        "stops": _STOP,
        "symbols": _SYMBOL,
    }.items():
        stats[name] = _arcsine_ratio(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(byte_classes == byte_class), texts.bounds
                )
            ),
            n_bytes,
        )
    return np.column_stack([stats[name] for name in STATISTIC_NAMES])


def _build_byte_class_table() -> bytes:
    """Build a translation table from byte to character class. Non-ASCII bytes count as lowercase letters."""
    chars_by_class = {
        _LOWER: string.ascii_lowercase,
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _STOP: ".,",
        _BLANK: string.whitespace,
    }
    class_by_byte = {
        ord(char): byte_class
        for byte_class, chars in chars_by_class.items()
        for char in chars
    }
    return bytes(
        class_by_byte.get(byte, _SYMBOL if byte < 128 else _LOWER)
        for byte in range(256)
    )


def _split_lines(texts: TextBuffer) -> TextSegments:
    starts = np.union1d(texts.bounds, np.flatnonzero(texts.mapped() == ord("\n")) + 1)
    return TextSegments(texts.data, starts, np.searchsorted(starts, texts.bounds))


def _count_repeats(
    text_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicates (excluding first occurrences), in total and for its most frequent value."""
    keys = np.sort(text_ids << 32 | codes)
    run_starts = find_run_starts(keys)
    run_text_ids = keys[run_starts] >> 32
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, n_texts), max_repeats


def _arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(count / np.maximum(total, 1)))
