"""Test substring deduplication against a brute-force scan that tracks every window in a set."""

import random

import numpy as np
import pyarrow as pa
import pytest

from slipgauge.errors import ParameterError
from slipgauge.llm.queries import repeated_passages
from slipgauge.llm.substring_dedup import (
    find_frequent_sequences,
    remove_repeated_spans,
    find_repeated_spans,
)
from slipgauge.llm.super_kmers import MinimizerPartitioner
from slipgauge.plain_sql import load_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    run_corpus_sql,
    make_documents,
    random_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal


def find_repeated_positions(texts: list[str | None], window: int) -> list[set[int]]:
    seen = set()
    repeated_positions = [set() for _ in texts]
    for words, doc_positions in zip(map(blank_separated, texts), repeated_positions):
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                doc_positions.update(range(start, start + window))
            seen.add(ngram)
    return repeated_positions


def assert_matches_brute_force(spark, texts, window):
    actual = sorted(
        remove_repeated_spans(make_documents(spark, texts), window=window).collect()
    )
    for row, text, removed_positions in zip(
        actual, texts, find_repeated_positions(texts, window), strict=True
    ):
        expected_words = [
            word
            for position, word in enumerate(blank_separated(text))
            if position not in removed_positions
        ]
        assert (blank_separated(row.text), row.n_removed) == (
            expected_words,
            len(removed_positions),
        )
        assert removed_positions or row.text == text


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(0)
    passages = [random_text(rng, size) for size in (19, 20, 21, 60, 200)]
    shared_passage_texts = [
        f"{random_text(rng, 15)} {rng.choice(passages)}\n{random_text(rng, 15)}"
        for _ in range(150)
    ]
    small_vocab_texts = [random_text(rng, 2000, vocabulary=2) for _ in range(3)]
    return [
        *EDGE_CASE_TEXTS,
        *shared_passage_texts,
        *small_vocab_texts,
        *[passages[-1]] * 80,
        "same " * 100,
        "a b c " * 50,
        passages[3].upper(),
    ]


@pytest.mark.parametrize("window", [1, 4, 20])
def test_overlapping_texts_match_brute_force(spark, window):
    assert_matches_brute_force(spark, make_overlapping_texts(), window)


def test_removes_spans_repeated_within_and_copied_from_long_text(spark, at_scale):
    long_text = random_text(random.Random(1), 400_000)
    assert_matches_brute_force(
        spark,
        [
            f"{long_text} {long_text[:5000]}",
            *make_overlapping_texts(),
            long_text[-900:],
        ],
        20,
    )


@pytest.mark.parametrize(
    "held_bytes", [1, 20_000], ids=["every bucket", "some buckets"]
)
def test_finds_all_repeats_when_buckets_exceed_memory_limit(spark, held_bytes):
    texts = make_overlapping_texts()
    repeated_positions = [set() for _ in texts]
    for span in find_repeated_spans(
        make_documents(spark, texts), held_bytes=held_bytes
    ).collect():
        repeated_positions[span.doc_id].update(
            range(span.first_word, span.last_word + 1)
        )
    assert repeated_positions == find_repeated_positions(texts, 20)


def test_handles_input_without_size_statistics(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c"), (2, "x a b c")], "doc_id long, text string"
    )
    assert_rows_equal(find_repeated_spans(docs_df, window=3), [(2, 1, 3)])


def test_frequent_phrase_does_not_skew_buckets(spark):
    rng = random.Random(2)
    phrase = random_text(rng, 15)
    texts = [
        f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}" for _ in range(3000)
    ]
    block = pa.record_batch(
        {"id": range(3000), "first_word": [0] * 3000, "text": texts}
    )

    def max_bucket_fraction(excluded_sequences: np.ndarray) -> float:
        run_locations = (
            MinimizerPartitioner(
                window=20, sequence=3, buckets=100, barred=excluded_sequences
            )
            .runs(block)
            .places
        )
        return (
            np.bincount(run_locations["bucket"], run_locations["windows"]).max()
            / run_locations["windows"].sum()
        )

    frequent_sequences = find_frequent_sequences(make_documents(spark, texts), 3, 2000)
    assert (
        max_bucket_fraction(frequent_sequences)
        < 0.02
        < 0.05
        < max_bucket_fraction(frequent_sequences[:0])
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = make_documents(spark, ["a b c", "\tx\n\na  b\nc y\n", "a b c"])
    assert_rows_equal(
        remove_repeated_spans(docs_df, window=3),
        [(0, "a b c", 0), (1, "\tx\n\ny\n", 3), (2, "", 3)],
    )
    assert_rows_equal(find_repeated_spans(docs_df, window=3), [(1, 1, 3), (2, 0, 2)])


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(-5, "a b"), (-5, "a b"), (None, "a b"), (2**62, "a b c"), (2**62, "a b c")]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "n_removed", "removed"
    )
    cleaned_df = remove_repeated_spans(docs_df, window=2)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (-5, "a b", 0),
        (-5, "a b", 0),
        (None, "a b", 0),
        (2**62, "c", 2),
        (2**62, "c", 2),
    ]
    assert_rows_equal(
        cleaned_df.filter("spans = 'clash' AND row = 'clash'").select(
            "doc_id", "text", "n_removed"
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert_rows_equal(remove_repeated_spans(make_documents(spark, [])), [])
    with pytest.raises(ParameterError):
        remove_repeated_spans(make_documents(spark, []), window=0)


def test_sample_documents_match_reference_sql(spark, sample_source):
    assert_tables_equal(
        repeated_passages(spark, sample_source),
        run_corpus_sql(sample_source, load_statement("repeated_passages")),
    )
