"""Byte-level BPE encoding and decoding with higher-order functions.

Spark applies the ranked merges as a fold over the byte array of each distinct word, looking up ranks in a map literal.
Joining the results back to every occurrence would shuffle several times the corpus size. Instead, frequent words are
encoded once into a size-bounded broadcast dictionary, and each text's remaining distinct words are encoded map-side.
Texts are never shuffled, so neither frequent words nor heavily duplicated texts cause task skew.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.support.expressions import json_literal, let
from slipgauge.llm.support.inputs import (
    select_id_and_text,
    frequent_key_filter,
    sample_by_bytes,
)
from slipgauge.llm.support.pretokens import bpe_merge, pretokenize
from slipgauge.llm.support.texts import (
    TextBuffer,
    iter_block_ranges,
    sizes_to_offsets,
    factorize,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from slipgauge.runtime.workspace import materialize, release_materialized

# The fold is quadratic in word length. Longer words use a heap-based merge, which produces the same tokens.
_MAX_FOLD_WORD_BYTES = 256

# The vocabulary is embedded in the query plan, so its size is capped. The largest id marks a pair that does not merge.
_ID_BITS = 20
_NO_MERGE = (1 << _ID_BITS) - 1
_NUM_BUCKETS = 8191
_MERGED_MARKER = -1


@dataclass(frozen=True)
class ByteBpeTokenizer:
    """A byte-level BPE tokenizer defined by a mapping from token bytes to rank. The rank is also the token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ParameterError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        if not all(0 <= rank < _NO_MERGE for rank in self.ranks.values()):
            raise ParameterError(f"ranks must be from 0 to {_NO_MERGE - 1}")

    @classmethod
    def load(cls, path: str | Path) -> ByteBpeTokenizer:
        """Load a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        *,
        sampled_bytes: int = 96 << 20,
        dictionary_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return ``id_col`` and the ``token_ids`` of the full text for every row. Special tokens are not recognized.

        The broadcast dictionary takes about ``dictionary_bytes`` and is built from a ``sampled_bytes`` sample of the
        input. Both settings only affect where a word is encoded, never the resulting tokens.

        A null or empty text has no tokens. Among pairs of equal rank, the leftmost merges first. Rows are encoded
        independently, so ids may be null or duplicated. Other columns are ignored, and empty input gives empty output.
        """
        texts = select_id_and_text(docs, id_col, text_col)
        sc = docs.sparkSession.sparkContext
        dictionary_bc = sc.broadcast(
            self._dictionary(sample_by_bytes(texts, sampled_bytes), dictionary_bytes)
        )
        ranks_bc = sc.broadcast(dict(self.ranks))
        partially_encoded = texts.mapInArrow(
            lambda batches: _encode_known_words(batches, dictionary_bc.value, ranks_bc),
            f"{texts.schema[:1].toDDL()}, known array<array<int>>, gaps array<int>, words array<array<tinyint>>",
        )

        def fill_gaps(word_tokens: Column) -> Column:
            def append_gap_tokens(known_run: Column, word_index: Column) -> Column:
                return F.when(word_index.isNull(), known_run).otherwise(
                    F.concat(known_run, word_tokens[word_index])
                )

            return F.flatten(F.zip_with("known", "gaps", append_gap_tokens))

        encoded_words = let(
            self._rank_map,
            lambda merges: F.transform("words", lambda word: self._fold(word, merges)),
        )
        return partially_encoded.select(
            F.col("id").alias(id_col), let(encoded_words, fill_gaps).alias("token_ids")
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array gives null; null and unknown ids are skipped."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        # Spark strings can hold arbitrary bytes and, unlike binary values, can be concatenated in one linear pass.
        vocab = json_literal(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            "array<binary>",
        ).cast("array<string>")
        return F.array_join(
            F.transform(token_ids, lambda token_id: F.get(vocab, token_id)), ""
        ).cast("binary")

    def _dictionary(
        self, texts: DataFrame, max_bytes: int
    ) -> tuple[pa.Array, pa.ListArray]:
        """Build the word-to-tokens lookup. Vocabulary entries come first, as a word that is a token skips merging."""
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word array<tinyint>, times long"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
        )
        frequent_words = word_counts.filter(
            frequent_key_filter(
                word_counts, "word", "times", 3 * F.size("word") + 8, max_bytes
            )
        )
        repartitioned = frequent_words.select("word").repartition(
            texts.sparkSession.sparkContext.defaultParallelism
        )
        encoded = repartitioned.withColumn(
            "tokens",
            let(self._rank_map, lambda merges: self._fold(F.col("word"), merges)),
        )
        words, tokens = (
            column.combine_chunks() for column in encoded.toArrow().columns
        )
        release_materialized(word_counts)
        vocab_tokens = pa.ListArray.from_arrays(
            np.arange(len(self.ranks) + 1), pa.array(self.ranks.values(), pa.int32())
        )
        all_words = pa.concat_arrays(
            [pa.array(self.ranks.keys(), pa.binary()), _to_binary(words)]
        )
        return all_words, pa.concat_arrays(
            [vocab_tokens, tokens.cast(vocab_tokens.type)]
        )

    @cached_property
    def _rank_map(self) -> Column:
        """Lookup table from each mergeable pair of token ids to its rank.

        A token's last merge is the same in any context as for its bytes in isolation, so one pair per token suffices.
        Spark map lookups are linear scans, so the literal is an array of small maps, one per hash bucket.
        """
        buckets: list[dict[int, int]] = [{} for _ in range(_NUM_BUCKETS)]
        for token, rank in self.ranks.items():
            parts = self._before_last_merge(token)
            if len(parts) == 2:
                pair_key = self.ranks[parts[0]] << _ID_BITS | self.ranks[parts[1]]
                buckets[pair_key % _NUM_BUCKETS][pair_key] = rank
        return json_literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )

    def _before_last_merge(self, token: bytes) -> list[bytes]:
        return bpe_merge(
            token,
            lambda left, right: (
                None if left + right == token else self.ranks.get(left + right)
            ),
        )

    def _fold(self, word: Column, merges: Column) -> Column:
        """Encode one word as token ids.

        The accumulator packs each part of the word into an integer: the rank of merging it with the next part in the
        high bits, and its token id in the low bits. The leftmost minimum is therefore the next merge, and only two
        ranks need to be looked up again after each merge.
        """
        byte_ids = json_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )

        def unpack_id(part: Column) -> Column:
            return part.bitwiseAND(_NO_MERGE)

        def pack_part(token_id: Column, next_id: Column) -> Column:
            pair_key = F.shiftleft(token_id, _ID_BITS).bitwiseOR(next_id)
            rank = F.coalesce(
                merges[pair_key % _NUM_BUCKETS][pair_key], F.lit(_NO_MERGE)
            )
            return F.shiftleft(rank, _ID_BITS).bitwiseOR(token_id)

        def apply_merge(
            parts: Column, merged_id: Column, right_index: Column
        ) -> Column:
            def update_part(part: Column, index: Column) -> Column:
                return (
                    F.when((index > right_index) | (index < right_index - 2), part)
                    .when(index == right_index, _MERGED_MARKER)
                    .when(
                        index == right_index - 1,
                        pack_part(merged_id, unpack_id(F.get(parts, right_index + 1))),
                    )
                    .otherwise(pack_part(unpack_id(part), merged_id))
                )

            return F.array_remove(F.transform(parts, update_part), _MERGED_MARKER)

        def merge_best_pair(parts: Column, _: Column) -> Column:
            def try_merge(min_part: Column) -> Column:
                merged_id = F.shiftright(min_part, _ID_BITS)
                position = F.array_position(parts, min_part).cast("int")
                return F.when(merged_id == _NO_MERGE, parts).otherwise(
                    let(position, lambda pos: apply_merge(parts, merged_id, pos))
                )

            return let(F.array_min(parts), try_merge)

        def init_parts(ids: Column) -> Column:
            return F.zip_with(ids, F.slice(ids, 2, _MAX_FOLD_WORD_BYTES), pack_part)

        initial_parts = let(
            F.transform(word, lambda byte: byte_ids[byte.bitwiseAND(255)]), init_parts
        )
        return F.transform(
            F.aggregate(word, initial_parts, merge_best_pair),
            lambda part: unpack_id(part).cast("int"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, counts = (
            pretokenize(TextBuffer.of(block["text"])).values().value_counts().flatten()
        )
        word_counts = pa.record_batch(
            [_to_byte_arrays(words), counts], ["word", "times"]
        )
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), _MAX_FOLD_WORD_BYTES)
        )


def _encode_known_words(
    batches: Iterator[pa.RecordBatch],
    dictionary: tuple[pa.Array, pa.ListArray],
    ranks_bc: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Encode each text as runs of ``known`` tokens, separated by ``gaps`` that index its distinct unknown ``words``."""
    known_words, known_tokens = dictionary
    for batch in iter_text_blocks(batches, 16 << 20):
        blocks = []
        for start, stop in iter_block_ranges(batch["text"]):
            words = pretokenize(TextBuffer.of(batch["text"][start:stop]))
            blocks.append(
                (
                    batch["id"][start:stop],
                    words.values().cast(pa.binary()),
                    words.bounds,
                )
            )
        # Each index_in call hashes the whole dictionary, so look up several blocks in one call.
        dictionary_indices = pc.index_in(
            pa.chunked_array([words for _, words, _ in blocks]), known_words
        )
        for ids, words, offsets in blocks:
            tokens = known_tokens.take(
                dictionary_indices[: len(words)].combine_chunks()
            )
            dictionary_indices = dictionary_indices[len(words) :]
            columns = _split_runs_and_gaps(
                words, _encode_long_words(words, tokens, ranks_bc), offsets
            )
            yield pa.record_batch([ids, *columns], ["id", "known", "gaps", "words"])


def _encode_long_words(
    words: pa.Array, tokens: pa.ListArray, ranks_bc: Broadcast
) -> pa.ListArray:
    long_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
    )
    long_indices = long_indices[np.asarray(tokens.take(long_indices).is_null())]
    if not len(long_indices):
        return tokens
    get_rank = ranks_bc.value.get
    word_parts = [
        bpe_merge(word, lambda left, right: get_rank(left + right))
        for word in words.take(long_indices).to_pylist()
    ]
    take_indices = np.arange(len(words))
    take_indices[long_indices] = len(words) + np.arange(len(long_indices))
    return pa.concat_arrays(
        [
            tokens,
            pa.array([[*map(get_rank, parts)] for parts in word_parts], tokens.type),
        ]
    ).take(take_indices)


def _split_runs_and_gaps(
    words: pa.Array, tokens: pa.ListArray, offsets: np.ndarray
) -> list[pa.Array]:
    gaps = np.flatnonzero(tokens.is_null())
    gap_offsets = np.searchsorted(gaps, offsets)
    run_offsets = tokens.offsets.to_numpy()[np.sort(np.concatenate([offsets, gaps]))]
    runs = pa.ListArray.from_arrays(run_offsets, tokens.values)

    text_ids, (codes, _) = offsets_to_segment_ids(gap_offsets), factorize(
        words.take(gaps)
    )
    _, first_gaps, distinct_indices = np.unique(
        text_ids << 32 | codes, return_index=True, return_inverse=True
    )
    distinct_offsets = sizes_to_offsets(
        np.bincount(text_ids[first_gaps], minlength=len(offsets) - 1)
    )
    return [
        pa.ListArray.from_arrays(gap_offsets + np.arange(len(offsets)), runs),
        pa.ListArray.from_arrays(
            gap_offsets,
            (distinct_indices - distinct_offsets[text_ids]).astype(np.int32),
        ),
        pa.ListArray.from_arrays(
            distinct_offsets, _to_byte_arrays(words.take(gaps[first_gaps]))
        ),
    ]


def _to_byte_arrays(words: pa.Array) -> pa.ListArray:
    buffer = TextBuffer.of(words)
    return pa.ListArray.from_arrays(buffer.bounds, buffer.mapped().view(np.int8))


def _to_binary(words: pa.ListArray) -> pa.Array:
    offsets = words.offsets.to_numpy() if len(words) else np.zeros(1, np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.values.to_numpy())]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)
