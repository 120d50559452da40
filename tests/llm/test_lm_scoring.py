"""Tests that language model scores match reference context tree weighting (CTW) and unigram implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.lm_scoring import score_texts
from slipgauge.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    make_documents,
    lowered,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal


class ReferenceContextTree:
    """Sequential CTW in exact fractions. Each bit's probability is the root probability's after/before ratio."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: ((0, 0), Fraction(1), Fraction(1), Fraction(1))
        )

    def log10(self, text: str | None, learn: bool) -> float:
        data = b"\xff" * self.depth + lowered(text).encode() + b"\xff"
        log_prob = 0.0
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index in range(8):
                log_prob += math.log10(
                    self._bit(
                        data[:position], bits[:bit_index], int(bits[bit_index]), learn
                    )
                )
        return log_prob

    def _bit(self, context: bytes, bit_prefix: str, bit: int, learn: bool) -> Fraction:
        ratio = Fraction(1)
        for depth in range(self.depth, -1, -1):
            key = bit_prefix, context[len(context) - depth :]
            counts, kt_estimate, children_prob, weighted_prob = self.nodes[key]
            kt_estimate = kt_estimate * Fraction(
                2 * counts[bit] + 1, 2 * sum(counts) + 2
            )
            children_prob = children_prob * ratio
            updated_prob = (
                kt_estimate
                if depth == self.depth
                else (kt_estimate + children_prob) / 2
            )
            ratio = updated_prob / weighted_prob
            if learn:
                self.nodes[key] = (
                    (counts[0] + 1 - bit, counts[1] + bit),
                    kt_estimate,
                    children_prob,
                    updated_prob,
                )
        return ratio


def expected_unigram_rows(
    texts: dict[int, str | None], held_out_ids: set[int]
) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*blank_separated(lowered(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    total, rows = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        rows.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("depth", "broadcast_bytes"), [(2, 1 << 20), (3, 0), (4, 1000)]
)
def test_scores_match_reference_across_broadcast_limits(
    spark, at_scale, depth, broadcast_bytes
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *[random_text(rng, 8, vocabulary=12) for _ in range(12)]]
    held_out_ids = set(range(0, len(texts), 4))
    tree = ReferenceContextTree(depth)
    for doc_id, text in enumerate(texts):
        if doc_id not in held_out_ids:
            tree.log10(text, learn=True)
    unigram_rows = expected_unigram_rows(dict(enumerate(texts)), held_out_ids)
    expected = [(*row, tree.log10(texts[row[0]], learn=False)) for row in unigram_rows]
    result_df = score_texts(
        make_documents(spark, texts),
        F.col("doc_id") % 4 != 0,
        depth=depth,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(result_df.drop("bits_per_byte"), expected)


def test_bits_per_byte_approximates_entropy_for_long_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("acgt", k=size)) for size in (5_000_000, 100_000)] + [
        "unlike the others"
    ]
    actual = sorted(
        score_texts(make_documents(spark, texts), F.col("doc_id") == 0).collect()
    )
    assert [row.bits_per_byte for row in actual[:2]] == pytest.approx([2, 2], abs=0.01)
    assert actual[2].bits_per_byte > 8


def test_handles_empty_training_set_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "score",
        "bits",
    )
    duplicate_rows = [(1, True, 3, 0, 0, 0.0, -32 * math.log10(2), 8.0)] * 2
    assert_rows_equal(
        score_texts(docs_df, F.col("doc_id") > 5),
        [*duplicate_rows, (None, True, 1, 0, 0, 0.0, -8 * math.log10(2), 8.0)],
    )


def test_handles_empty_input_and_rejects_out_of_range_depth(spark):
    assert_rows_equal(score_texts(make_documents(spark, []), F.lit(True)), [])
    with pytest.raises(ParameterError):
        score_texts(make_documents(spark, []), F.lit(True), depth=9)


def test_scores_sample_documents(spark, sample_source):
    texts = load_sample_texts(sample_source)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = language_model_scores(spark, sample_source).toArrow()
    assert_rows_equal(
        actual.drop_columns(["score", "bits_per_byte"]),
        expected_unigram_rows(texts, held_out_ids),
    )
    assert actual.filter(actual["held_out"])["bits_per_byte"].to_pandas().median() < 2.5
