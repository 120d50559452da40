"""Tests for the quality classifier's text statistics, discriminant scores and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from slipgauge.errors import ParameterError
from slipgauge.llm.document_statistics import STATISTIC_NAMES, compute_text_statistics
from slipgauge.llm.quality import drop_poor_quality, fit_quality_model, score_quality
from slipgauge.llm.queries import document_quality, read_table, train_quality_model
from slipgauge.llm.support.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    random_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df


def compute_statistics(texts: list[str | None]) -> np.ndarray:
    return compute_text_statistics(TextBuffer.of(pa.array(texts, pa.string())))


def labels(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, quality int", rows), "text"
    )


def test_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTIC_NAMES,
            compute_statistics(["The cat sat down.\nThe cat sat down.\nthe 42 ###"])[0],
        )
    )
    expected_sizes = {"words": 11, "word_length": 36 / 11, "line_length": 11 / 3}
    byte_ratios = {
        "capitals": 2 / 46,
        "digits": 2 / 46,
        "stops": 2 / 46,
        "symbols": 3 / 46,
    }
    word_counts = {
        "short_words": 9,
        "plain_words": 7,
        "repeated_words": 5,
        "commonest_word": 2,
        "repeated_phrases": 2,
    }
    expected_ratios = (
        byte_ratios
        | {name: count / 11 for name, count in word_counts.items()}
        | {"repeated_lines": 1 / 3}
    )
    assert {name: math.expm1(actual[name]) for name in expected_sizes} == pytest.approx(
        expected_sizes
    )
    assert {
        name: math.sin(actual[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)


def test_statistics_are_independent_of_batching():
    batch_stats = compute_statistics(EDGE_CASE_TEXTS * 2)
    assert np.array_equal(
        batch_stats,
        np.vstack([compute_statistics([text]) for text in EDGE_CASE_TEXTS * 2]),
    )
    assert np.isfinite(batch_stats).all() and not batch_stats[:2].any()


def test_scores_match_reference_regularized_discriminant_analysis(spark):
    rng = random.Random(0)
    train_labels = np.arange(200) % 4 > 0
    texts = [
        random_text(rng, rng.randrange(20, 90), vocabulary=60 if is_good else 40)
        for is_good in train_labels
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(rng, 400_000)]
    features = compute_statistics(texts)
    log_joint = []
    features_by_class = [
        features[:200][train_labels == is_good] for is_good in (False, True)
    ]
    priors = [(len(samples) + 1) / 202 for samples in features_by_class]
    pooled_covariance = sum(
        prior * np.cov(samples.T, bias=True)
        for prior, samples in zip(priors, features_by_class)
    )
    for prior, samples in zip(priors, features_by_class):
        covariance = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance
        )
        covariance += 0.3 * np.diag(np.maximum(features[:200].var(axis=0), 1e-4))
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_joint.append(
            math.log(prior) - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    docs_df = make_documents(spark, texts)
    model = fit_quality_model(
        docs_df,
        labels(spark, enumerate(map(int, train_labels))),
        pooling=0.2,
        shrinkage=0.3,
    )
    actual = [
        row.score
        for row in sorted(score_quality(docs_df, model).drop("text").collect())
    ]
    assert actual == pytest.approx(
        np.exp(log_joint[1] - np.logaddexp(*log_joint)), abs=1e-7
    )


def test_handles_single_class_invalid_labels_duplicate_rows_and_conflicting_columns(
    spark,
):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(
            spark, [(1, "a b"), (1, "a b"), (2, None), (3, "c"), (None, "d")]
        ),
        "score",
    )
    model = fit_quality_model(
        docs_df,
        labels(spark, [(1, 1), (2, 1), (2, 1), (3, None), (3, 7), (None, 0), (9, 0)]),
    )
    scored_df = score_quality(docs_df, model)
    filtered_df = drop_poor_quality(docs_df, model)
    assert scored_df.columns == filtered_df.columns == docs_df.columns
    assert [row.score for row in scored_df.collect()] == pytest.approx([4 / 5] * 5)
    assert filtered_df.where("score = 'clash'").count() == 5
    assert drop_poor_quality(docs_df, model, acceptance=0.9).isEmpty()


def test_max_examples_limits_training_set_size(spark):
    docs_df = make_documents(spark, ["a"] * 30)
    model = fit_quality_model(
        docs_df, labels(spark, [(doc_id, 1) for doc_id in range(30)]), max_examples=8
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(9 / 10)


def test_handles_empty_input_and_rejects_invalid_shrinkage(spark):
    model = fit_quality_model(make_documents(spark, []), labels(spark, []))
    assert_rows_equal(score_quality(make_documents(spark, []), model), [])
    assert_rows_equal(
        score_quality(make_documents(spark, ["a"]), model), [(0, "a", 0.5)]
    )
    with pytest.raises(ParameterError):
        fit_quality_model(make_documents(spark, []), labels(spark, []), shrinkage=0)


def test_held_out_accuracy_on_sample_documents(spark, sample_source):
    result_pdf = document_quality(spark, sample_source).toArrow().to_pandas()
    assert list(result_pdf["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf["doc_id"]
    ]
    assert (
        result_pdf["score"].between(0, 1).all()
        and (result_pdf["predicted"] == (result_pdf["score"] >= 0.3)).all()
    )
    held_out_pdf = result_pdf[result_pdf["held_out"]].merge(
        run_corpus_sql(sample_source, "FROM labels").to_pandas()
    )
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() >= 0.95


def test_long_text_is_not_dropped_for_length_alone(spark, sample_source):
    concat_sql = "SELECT quality, string_agg(text, chr(10) ORDER BY doc_id) FROM documents JOIN labels USING (doc_id)"
    columns = (
        run_corpus_sql(sample_source, f"{concat_sql} GROUP BY quality")
        .to_pydict()
        .values()
    )
    model = train_quality_model(
        read_table(spark, sample_source, "documents"), sample_source
    )
    assert_rows_equal(
        drop_poor_quality(make_documents_with_ids(spark, zip(*columns)), model).select(
            "doc_id"
        ),
        [(1,)],
    )
