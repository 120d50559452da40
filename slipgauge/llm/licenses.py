"""Detect licenses and license notices in text by template matching.

A passage matches only if it contains all of a template's required text exactly, so a license with a modified or added
condition is not mistaken for the original. Texts are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.llm.license_templates import TEMPLATES, LicenseTemplate
from slipgauge.llm.support.expressions import covered_positions
from slipgauge.llm.support.inputs import select_id_and_text
from slipgauge.llm.support.texts import SPACE, TextBuffer, iter_text_blocks
from slipgauge.llm.token_automata import Automaton, compile_template

_PASSAGE_SCHEMA = "struct<label: string, kind: string, first_word: int, last_word: int>"
_SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else SPACE for byte in range(256)
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each row's full text and return ``id_col``, ``n_words``, ``passages``, ``labels`` and ``coverage``.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0.
    ``passages`` lists ``label``, ``kind``, ``first_word`` and ``last_word`` for every match not nested in a longer
    match of the same template, sorted by position and then by template order. ``labels`` are distinct and sorted.
    ``coverage`` is the fraction of words inside a passage, which distinguishes a license file from a brief mention.

    A null or empty text has no words and a coverage of 0. Rows are scanned independently, so ids may be null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [compile_template(template.markup, vocabulary) for template in templates]
    scanner = _LicenseScanner(
        vocabulary=pa.array([word + b" " for word in vocabulary], pa.large_binary()),
        automata=automata,
        first_words=[list(automaton.first_labels()) for automaton in automata],
        labels=pa.array([template.label for template in templates], pa.string()),
        kinds=pa.array([template.kind for template in templates], pa.string()),
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                [block["id"], *scanner.scan(TextBuffer.of(block["text"]))],
                ["id", "n_words", "passages"],
            )

    texts = select_id_and_text(docs, id_col, text_col)
    n_covered = F.size(covered_positions(F.col("passages")))
    return texts.mapInArrow(
        scan_batches,
        f"{texts.schema[:1].toDDL()}, n_words long, passages array<{_PASSAGE_SCHEMA}>",
    ).select(
        F.col("id").alias(id_col),
        "n_words",
        "passages",
        F.sort_array(F.array_distinct("passages.label")).alias("labels"),
        (n_covered / F.greatest("n_words", F.lit(1))).alias("coverage"),
    )


class _LicenseScanner(NamedTuple):
    """Compiled license templates. Every field except ``vocabulary`` has one entry per template."""

    vocabulary: pa.Array
    automata: list[Automaton]
    first_words: list[list[int]]
    labels: pa.Array
    kinds: pa.Array

    def scan(self, texts: TextBuffer) -> tuple[np.ndarray, pa.ListArray]:
        """Return the word count and the matched passages of each text."""
        words = (
            TextBuffer(texts.data.translate(_SEPARATORS_TO_SPACE), texts.bounds)
            .lowered()
            .words()
        )
        word_ids = (
            pc.index_in(words.values(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        in_vocab_positions = np.flatnonzero(word_ids < len(self.vocabulary))
        in_vocab_ids = word_ids[in_vocab_positions]

        match_arrays = [np.empty((3, 0), np.int64)]
        for template_id, (automaton, first_words) in enumerate(
            zip(self.automata, self.first_words)
        ):
            matches = automaton.matches(
                word_ids,
                in_vocab_positions[np.isin(in_vocab_ids, first_words, kind="sort")],
            )
            starts, ends = _filter_outermost_matches(*matches, words.bounds)
            match_arrays.append(
                np.stack([starts, ends, np.full(len(starts), template_id)])
            )
        all_matches = np.hstack(match_arrays)
        starts, ends, template_ids = all_matches[
            :, np.argsort(all_matches[0], kind="stable")
        ]

        passage_offsets = np.searchsorted(starts, words.bounds)
        text_starts = np.repeat(words.bounds[:-1], np.diff(passage_offsets))
        relative_positions = [
            (positions - text_starts).astype(np.int32)
            for positions in (starts, ends - 1)
        ]
        fields = [
            self.labels.take(template_ids),
            self.kinds.take(template_ids),
            *relative_positions,
        ]
        passages = pa.StructArray.from_arrays(
            fields, ["label", "kind", "first_word", "last_word"]
        )
        return np.diff(words.bounds), pa.ListArray.from_arrays(
            passage_offsets, passages
        )


def _filter_outermost_matches(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop matches that cross a text boundary, then those nested inside another match."""
    in_bounds = (
        ends <= text_offsets[np.searchsorted(text_offsets, starts, side="right")]
    )
    order = np.flatnonzero(in_bounds)[np.lexsort((-ends[in_bounds], starts[in_bounds]))]
    starts, ends = starts[order], ends[order]
    is_outermost = ends > np.append(0, np.maximum.accumulate(ends))[:-1]
    return starts[is_outermost], ends[is_outermost]
