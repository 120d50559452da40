"""Tests for classification metrics against hand-calculated values and brute-force implementations."""

import random
from statistics import median_high

import pytest

from slipgauge.operators import metrics
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df

TEXTBOOK_CASES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
INVALID_CASES = [(None, 0.5), (1, None), (1, float("nan"))]


def make_noisy_cases(count, seed, low=0.0, width=1.0, digits=2):
    rng = random.Random(seed)
    labels = [rng.random() < 0.4 for _ in range(count)]
    return [
        (label, low + width * round(0.7 * rng.random() + 0.3 * label, digits))
        for label in labels
    ]


def make_grouped_cases(spark, groups):
    rows = [(name, *case) for name, cases in groups.items() for case in cases]
    return create_df(spark, "team string, y boolean, p double", rows)


def test_score_equal_to_threshold_is_predicted_positive(spark):
    metrics_df = metrics.evaluate_thresholds(
        create_df(spark, "y int, p double", TEXTBOOK_CASES + INVALID_CASES),
        "y",
        "p",
        [0.4, 0.9],
    )
    expected = [
        (0.4, 1, 1, 1, 1, 2, 0.5, 0.5, 0.5, 0.5, 0.75, 5 / 6),
        (0.9, 0, 0, 2, 2, 0, 0, 0, 0, 0.5, 0.75, 5 / 6),
    ]
    assert_rows_equal(metrics_df, expected)


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([], (0, 0, 0, 0, 0, 0, 0, 0, 0, None, None)),
        ([(1, 0.9)], (1, 0, 0, 0, 1, 1, 1, 1, 1, None, 1)),
        ([(0, 0.9)], (0, 1, 0, 0, 1, 0, 0, 0, 0, None, None)),
    ],
)
def test_returns_row_when_class_is_missing(spark, cases, expected):
    assert_rows_equal(
        metrics.evaluate_thresholds(
            create_df(spark, "y int, p double", cases), "y", "p", [0.5]
        ),
        [(0.5, *expected)],
    )


def test_ranking_metrics_with_ties(spark, at_any_size):
    cases = make_noisy_cases(600, seed=1)
    metrics_df = metrics.evaluate_thresholds(
        create_df(spark, "y boolean, p double", cases), "y", "p", [0.5]
    )
    expected = (brute_force.roc_auc(cases), brute_force.average_precision(cases))
    assert_rows_equal(metrics_df.select("roc_auc", "average_precision"), [expected])


def test_threshold_curve(spark, at_scale):
    assert_rows_equal(
        metrics.threshold_curve(
            create_df(spark, "y int, p double", TEXTBOOK_CASES), "y", "p"
        ),
        [
            (0.8, 1, 0, 1, 1, 0.5, 0),
            (0.4, 1, 1, 1, 0.5, 0.5, 0.5),
            (0.35, 2, 1, 0, 2 / 3, 1, 0.5),
            (0.1, 2, 2, 0, 0.5, 1, 1),
        ],
    )


def test_score_of_one_falls_in_top_calibration_bin(spark):
    calibration_df = metrics.calibration_curve(
        create_df(
            spark, "y int, p double", [*TEXTBOOK_CASES, (0, 1.0), *INVALID_CASES]
        ),
        "y",
        "p",
        bands=2,
    )
    assert_rows_equal(calibration_df, [(0, 3, 0.85 / 3, 1 / 3), (0.5, 2, 0.9, 0.5)])


def test_groups_are_evaluated_independently(spark, at_scale):
    groups = {
        "a": make_noisy_cases(200, seed=2),
        None: make_noisy_cases(400, seed=3),
        "one class": [(True, 0.2)],
    }

    def predicted_positive_rate(cases, target_label):
        scores = [score for label, score in cases if label == target_label]
        return sum(score >= 0.4 for score in scores) / max(len(scores), 1)

    expected = [
        (name, len(cases), sum(label for label, _ in cases), brute_force.roc_auc(cases))
        + (predicted_positive_rate(cases, True), predicted_positive_rate(cases, False))
        for name, cases in groups.items()
    ]
    assert_rows_equal(
        metrics.evaluate_groups(
            make_grouped_cases(spark, groups), "y", "p", ["team"], 0.4
        ),
        expected,
    )


@pytest.mark.parametrize(
    "spread",
    [{}, {"low": 0.9991, "width": 0.0003}],
    ids=["spread out", "all in one bin"],
)
def test_approximate_metrics_are_within_tolerance(spark, spread):
    groups = {
        "a": make_noisy_cases(3000, seed=4, digits=6, **spread),
        "b": make_noisy_cases(9, seed=5),
    }
    estimates = metrics.evaluate_groups_approx(
        make_grouped_cases(spark, groups), "y", "p", ["team"]
    ).collect()
    assert sorted(row.team for row in estimates) == sorted(groups)
    for row in estimates:
        cases = groups[row.team]
        assert (row.cases, row.positives) == (
            len(cases),
            sum(label for label, _ in cases),
        )
        assert row.roc_auc == pytest.approx(brute_force.roc_auc(cases), abs=0.005)
        assert row.median_score == pytest.approx(
            median_high(score for _, score in cases), abs=0.0005
        )
