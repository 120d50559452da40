"""Count byte-level BPE tokens without materializing them.

At load time, BPE is applied to each vocabulary entry to verify whether it encodes to a single token. Vocabulary
membership is not enough, since higher-priority merges can segment a string differently. A pre-token that matches a
verified entry counts as 1 directly. Only the others are merged, once per block of texts. Counting needs no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slipgauge.errors import ParameterError
from slipgauge.llm.support.inputs import select_id_and_text
from slipgauge.llm.support.pretokens import bpe_merge, pretokenize
from slipgauge.llm.support.texts import (
    TextBuffer,
    iter_block_ranges,
    sizes_to_offsets,
    segment_sums,
    iter_text_blocks,
)

# Bytes of text over which pre-tokens are deduplicated, and the number of pre-tokens per vectorized merge batch.
_BLOCK_BYTES = 16 << 20
_WORDS_PER_STEP = 1 << 14
# Vectorized merging is quadratic in word length, so longer words fall back to the heap-based merge.
_MAX_VECTORIZED_WORD_BYTES = 256
_NO_RANK = (1 << 31) - 1


class TokenCounter(NamedTuple):
    """A tokenizer preprocessed for token counting. Create one with :func:`load_token_counter`."""

    whole_tokens: pa.Array
    ids: dict[bytes, int]
    # Merge rules in rank order: the two input token ids packed into one integer, and the resulting token id.
    pairs: pd.Index
    products: np.ndarray
    added_tokens: tuple[bytes, ...]

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the token count of each text. The column must have at least one row."""
        segments, offsets = self._between_added_tokens(column)
        chunks, sizes = [], []
        for start, end in iter_block_ranges(segments):
            words = pretokenize(TextBuffer.of(segments[start:end]))
            chunks.append(words.values().cast(pa.binary()))
            sizes.append(np.diff(words.bounds))
        words = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        token_counts = self._lengths(words.dictionary)[words.indices.to_numpy()]
        return (
            segment_sums(
                segment_sums(token_counts, sizes_to_offsets(np.concatenate(sizes))),
                offsets,
            )
            + np.diff(offsets)
            - 1
        )

    def merged(self, word: bytes) -> list[bytes]:
        """Apply BPE merges to a single pre-token and return its tokens."""

        def get_rank(left: bytes, right: bytes) -> int | None:
            pair = self.ids[left] << 32 | self.ids[right]
            return self.pairs.get_loc(pair) if pair in self.pairs else None

        return bpe_merge(word, get_rank)

    def _between_added_tokens(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on added tokens, returning the segments and the offset of each text's first segment."""
        data = TextBuffer.of(column).data
        if not any(token in data for token in self.added_tokens):
            return column, np.arange(len(column) + 1)
        added_token_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
        )
        texts = column.cast(pa.large_binary()).to_pylist()
        segments = pa.array(
            [added_token_pattern.split(text or b"") for text in texts],
            pa.list_(pa.large_binary()),
        )
        return segments.values, segments.offsets.to_numpy()

    def _lengths(self, words: pa.Array) -> np.ndarray:
        token_counts = np.ones(len(words), np.int32)
        needs_merge = ~np.asarray(pc.is_in(words, self.whole_tokens))
        is_long = pc.binary_length(words).to_numpy() > _MAX_VECTORIZED_WORD_BYTES
        for index in np.flatnonzero(needs_merge & is_long):
            token_counts[index] = len(self.merged(words[index].as_py()))
        short_indices = np.flatnonzero(needs_merge & ~is_long)
        for start in range(0, len(short_indices), _WORDS_PER_STEP):
            batch_indices = short_indices[start : start + _WORDS_PER_STEP]
            token_counts[batch_indices] = self._merged_lengths(
                TextBuffer.of(words.take(batch_indices))
            )
        return token_counts

    def _merged_lengths(self, words: TextBuffer) -> np.ndarray:
        """Count tokens per word with vectorized BPE. Each step applies the lowest-ranked merge left in every word."""
        token_counts = np.diff(words.bounds)
        token_ids = np.array([self.ids[bytes([byte])] for byte in range(256)])[
            words.mapped()
        ]
        ranks = self._ranks(token_ids, np.roll(token_ids, -1))
        active_words = np.arange(len(token_counts))
        while len(active_words):
            offsets = sizes_to_offsets(token_counts[active_words])
            ranks[offsets[1:] - 1] = _NO_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_RANK
            left = best_merges[has_merge] & 0xFFFFFFFF
            token_ids[left] = self.products[best_merges[has_merge] >> 32]
            ranks[left - 1] = self._ranks(token_ids[left - 1], token_ids[left])
            ranks[left] = self._ranks(
                token_ids[left], token_ids.take(left + 2, mode="clip")
            )
            keep_mask = np.repeat(has_merge, np.diff(offsets))
            keep_mask[left + 1] = False
            token_ids = token_ids[keep_mask]
            ranks = ranks[keep_mask]
            active_words = active_words[has_merge]
            token_counts[active_words] -= 1
        return token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_RANK, ranks)


def load_token_counter(path: str | Path) -> TokenCounter:
    """Load a plain byte-level BPE tokenizer from ``tokenizers`` JSON and find the entries that encode to one token."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(tokenizer)
    byte_decoder = _build_byte_decoder()

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1", "replace")

    ids = {
        to_bytes(token): token_id
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    if any(bytes([byte]) not in ids for byte in range(256)):
        raise ParameterError(
            "a byte-level vocabulary needs a token for every single byte"
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    ranks = {
        (to_bytes(left), to_bytes(right)): rank
        for rank, (left, right) in enumerate(merges)
    }
    sorted_merges = sorted(ranks, key=ranks.get)
    whole_tokens = [
        token
        for token in ids
        if len(bpe_merge(token, lambda *pair: ranks.get(pair))) == 1
    ]
    return TokenCounter(
        whole_tokens=pa.array(whole_tokens, pa.binary()),
        ids=ids,
        pairs=pd.Index(
            [ids[left] << 32 | ids[right] for left, right in sorted_merges],
            dtype=np.int64,
        ),
        products=np.array(
            [ids[left + right] for left, right in sorted_merges], np.int64
        ),
        added_tokens=tuple(
            token["content"].encode() for token in tokenizer.get("added_tokens", [])
        ),
    )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col`` and the ``n_bytes`` and ``n_tokens`` of the full text for every row.

    No BOS or EOS token is added. An added token that appears in the text, such as an end marker, counts as one token.
    Null or empty text has zero bytes and zero tokens. Merge ties are broken leftmost first. Rows are counted
    independently, so ids may be null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    counter_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(counter))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            byte_counts = pc.binary_length(block["text"]).fill_null(0).cast(pa.int64())
            token_counts = TokenCounter(*counter_broadcast.value).count(block["text"])
            yield pa.record_batch(
                [block["id"], byte_counts, token_counts], ["id", "n_bytes", "n_tokens"]
            )

    counts = texts.mapInArrow(
        count_partition, f"{texts.schema[:1].toDDL()}, n_bytes long, n_tokens long"
    )
    return counts.withColumnRenamed("id", id_col)


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points back to bytes. Space and non-printable bytes use code points from 256 upward."""
    extra_code_points = count(256)
    return {
        (
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        model.get("type", "BPE") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        tokenizer.get("normalizer"),
        *map(model.get, unsupported_options),
        *(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(violations):
        raise ParameterError(
            "only byte-level BPE without normalisation, word markers or dropout can be counted"
        )
