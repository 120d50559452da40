"""Exact substring deduplication using super-k-mer partitioning.

Identical word windows have the same minimizer and so hash to the same bucket. Consecutive windows usually share a
minimizer, and each such run is shuffled as one packed string, which takes about 3x the text size instead of 20x. Each
bucket unpacks its runs and sorts the windows. Hashes are only used for partitioning; duplicates are always verified by
comparing the words.

Three optimizations keep buckets small without affecting the result. Identical runs are deduplicated as early as
possible, so only the first occurrence is passed on. Frequent word sequences are excluded from being minimizers. A
bucket that still exceeds its memory budget defers its runs to a second pass, which partitions each window by its hash.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.super_kmers import (
    PACKET_SCHEMA,
    MinimizerPartitioner,
    Runs,
    hash_words,
)
from slipgauge.llm.support.expressions import (
    WHITESPACE_CHARS,
    covered_positions,
    remove_words_at,
)
from slipgauge.llm.support.inputs import select_id_and_text, sample_by_bytes
from slipgauge.llm.support.texts import (
    TextBuffer,
    sizes_to_offsets,
    find_run_slices,
    find_run_starts,
    iter_text_blocks,
    rolling_hashes,
)
from slipgauge.operators.skew import SALT_COLUMN, HotKeys, estimate_input_bytes
from slipgauge.runtime.session import get_shuffle_partitions
from slipgauge.runtime.workspace import materialize

# Target size of an average bucket's packed strings, assuming the same compression ratio as the input files.
_STORED_BYTES_PER_BUCKET = 3 << 20
# A size estimate that needs more buckets than this is Spark's sentinel for an unknown size.
_MAX_BUCKETS = 1 << 30
_DEFAULT_BUCKETS_PER_PARTITION = 32
_SAMPLE_BYTES = 1 << 20
_MAX_FREQUENT_SEQUENCES = 1 << 21

_SPAN_COLUMNS = ["id", "first_word", "last_word"]


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove every word covered by a repeated window (see :func:`find_repeated_spans`), counting them in ``count_as``.

    All rows and columns are kept, except that the count replaces any existing ``count_as`` column. Each word is removed
    with its trailing whitespace. Texts without repeats, including null and empty ones, are unchanged. Rows with the
    same id have the same spans removed, and empty input produces empty output.
    """
    grouped_spans = find_repeated_spans(docs, id_col, text_col, window).groupBy(
        F.col(id_col).alias("id")
    )
    spans_by_id = grouped_spans.agg(
        F.collect_set(F.struct("first_word", "last_word")).alias("spans")
    )
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    # Never broadcast the spans: they grow with the corpus and are many times larger in memory than on disk. Skewed
    # join keys, including null ids, are salted by input partition id.
    hot_keys = HotKeys(rows, "id")
    salted = hot_keys.split(rows, "id", spread_by="spark_partition_id()")
    joined = salted.join(
        hot_keys.replicate(spans_by_id, "id").hint("shuffle_hash"),
        ["id", SALT_COLUMN],
        "left",
    )
    with_positions = joined.select(
        "row", covered_positions(F.col("spans")).alias("removed")
    )
    cleaned_row = F.col("row").withField(
        text_col,
        remove_words_at(F.col("row")[text_col], F.col("removed"), WHITESPACE_CHARS),
    )
    return with_positions.select(
        cleaned_row.withField(count_as, F.size("removed").cast("long")).alias("row")
    ).select("row.*")


def find_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    *,
    held_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``id_col``, ``first_word`` and ``last_word`` of possibly overlapping spans covering all repeated windows.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalization. A window is ``window``
    consecutive words in a text of any length. It is repeated if the same words also occur under a smaller integer id,
    or earlier in the same text, so the first occurrence is always kept. Null texts and texts shorter than a window have
    no spans.

    Rows with the same id are treated as one document, not as duplicates of each other. Rows with a null id cannot be
    ordered and are skipped. Other columns are ignored. Each task buffers about ``held_bytes`` of runs at a time.
    """
    if window < 1:
        raise ParameterError("a window needs at least one word")
    texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
    texts = texts.selectExpr("bigint(id) AS id", "0 AS first_word", "text")
    first_pass = materialize(
        _run_minimizer_pass(texts, window, math.ceil(window / 7), held_bytes)
    )
    spans = first_pass.filter("text IS NULL")
    unresolved_runs = first_pass.filter("text IS NOT NULL")
    if not unresolved_runs.isEmpty():
        spans = spans.union(
            _run_minimizer_pass(
                unresolved_runs.drop("last_word"), window, window, held_bytes
            )
        )
    return spans.select(*_SPAN_COLUMNS).withColumnRenamed("id", id_col)


def _run_minimizer_pass(
    texts: DataFrame, window: int, minimizer_length: int, held_bytes: int
) -> DataFrame:
    """Run one pass and return repeated spans (null ``text``) and unresolved runs (non-null ``text``)."""
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    windows_per_run = (window - minimizer_length + 2) / 2
    packed_bytes = estimate_input_bytes(texts) * (1 + (window - 1) / windows_per_run)
    n_buckets = n_partitions * (
        int(packed_bytes / n_partitions / _STORED_BYTES_PER_BUCKET) + 1
    )
    if n_buckets > _MAX_BUCKETS:
        n_buckets = n_partitions * _DEFAULT_BUCKETS_PER_PARTITION
    excluded_hashes = texts.sparkSession.sparkContext.broadcast(
        find_frequent_sequences(texts, minimizer_length, n_buckets * window)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partitioner = MinimizerPartitioner(
            window, minimizer_length, n_buckets, excluded_hashes.value
        )
        return map(
            partitioner.packets,
            _buffer_runs(map(partitioner.runs, iter_text_blocks(batches)), held_bytes),
        )

    packets = (
        texts.mapInArrow(pack_batches, PACKET_SCHEMA)
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    search = partial(
        _search_buckets,
        window=window,
        held_bytes=held_bytes,
        may_hand_on=minimizer_length < window,
    )
    return packets.mapInArrow(
        search, "id long, first_word int, last_word int, text binary"
    )


def find_frequent_sequences(
    texts: DataFrame, length: int, inverse_frequency: int
) -> np.ndarray:
    """Return the hashes of the word sequences whose frequency in a sample exceeds ``1 / inverse_frequency``.

    The result always has fewer than ``inverse_frequency`` entries.
    """

    def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes = rolling_hashes(
                hash_words(TextBuffer.of(block["text"]).words()), length
            )
            yield pa.record_batch(
                list(np.unique(hashes.view(np.int64), return_counts=True)),
                ["hash", "times"],
            )

    partial_counts = sample_by_bytes(texts.select("text"), _SAMPLE_BYTES).mapInArrow(
        count_sequences, "hash long, times long"
    )
    counts = partial_counts.groupBy("hash").agg(F.sum("times").alias("times"))
    threshold = counts.agg(F.sum("times")).scalar() / min(
        inverse_frequency, _MAX_FREQUENT_SEQUENCES
    )
    return (
        counts.filter(F.col("times") > threshold)
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )


def _buffer_runs(run_batches: Iterable[Runs], held_bytes: int) -> Iterator[Runs]:
    """Concatenate runs into batches of about ``held_bytes``, so that as many as possible are deduplicated locally."""
    buffer, buffered_bytes = [], 0
    for runs in run_batches:
        buffer.append(runs)
        buffered_bytes += runs.size()
        if buffered_bytes >= held_bytes:
            yield Runs.joined(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield Runs.joined(buffer)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int, held_bytes: int, may_hand_on: bool
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans one bucket at a time. The input packets must be sorted by bucket."""
    chunks = (
        batch[bucket_slice]
        for batch in batches
        for bucket_slice in find_run_slices(batch["bucket"].to_numpy())
    )
    for _, packets in groupby(chunks, lambda chunk: chunk["bucket"][0].as_py()):
        distinct_runs, overflowed = Runs(), False
        for new_runs in _buffer_runs(map(Runs.unpacked, packets), held_bytes):
            distinct_runs, duplicates = Runs.joined([distinct_runs, new_runs]).settled()
            yield _build_span_batch(duplicates, window)
            if overflowed := overflowed or (
                may_hand_on and distinct_runs.size() > held_bytes
            ):
                yield _build_unresolved_batch(distinct_runs)
                distinct_runs = Runs()
        yield _build_span_batch(distinct_runs.repeated_windows(window), window)


def _build_span_batch(locations: np.ndarray, window: int) -> pa.RecordBatch:
    """Convert runs of repeated windows to word spans, merging adjacent runs."""
    locations = locations[np.lexsort((locations["start"], locations["doc"]))]
    window_offsets = sizes_to_offsets(locations["windows"])
    group_starts = find_run_starts(
        locations["doc"], locations["start"] - window_offsets[:-1]
    )
    first_words = locations["start"][group_starts]
    last_words = (
        first_words
        + np.diff(window_offsets[group_starts], append=window_offsets[-1])
        + window
        - 2
    )
    columns = [
        locations["doc"][group_starts],
        first_words,
        last_words.astype(np.int32),
        pa.nulls(len(group_starts), pa.binary()),
    ]
    return pa.record_batch(columns, [*_SPAN_COLUMNS, "text"])


def _build_unresolved_batch(runs: Runs) -> pa.RecordBatch:
    last_words = pa.nulls(len(runs.places), pa.int32())
    columns = [
        runs.places["doc"].copy(),
        runs.places["start"].copy(),
        last_words,
        pa.array(runs.strings, pa.binary()),
    ]
    return pa.record_batch(columns, [*_SPAN_COLUMNS, "text"])
