"""Test the model queries against hand-computed results.

The 40 training tasks differ in a single feature: all ad-hoc tasks are overdue and all planned tasks are on time. The
10 test tasks follow the same rule, except for two on-time ad-hoc tasks and one overdue planned task.
"""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from slipgauge.errors import TrainingError
from slipgauge.jobs.risk import (
    EVALUATION_TABLE,
    SCORE_DISTRIBUTION_TABLE,
    MODEL_OUTPUT,
    SCORES_TABLE,
    model_score_review,
    risk_training_run,
)
from slipgauge.model.backtest import risk_model_backtest
from slipgauge.model.drift import feature_drift
from slipgauge.model.matrix import BASE_FEATURES
from slipgauge.model.risk import Boosting, RiskModel
from slipgauge.model.training import (
    feature_importances,
    model_error_analysis,
    risk_scores,
)
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import POSITION_DEPARTMENT_KEY
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import POSITIONS, TASKS
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.tables import write_tables

# With a single tree, a pure leaf has a margin of 1, which gives a probability of 1 / (1 + e^-2).
ONE_TREE = Boosting(trees=1)
HIGH = 0.8807970779778823
LOW = 1 - HIGH
EARLIER = date(2024, 1, 1)
LATER = date(2024, 4, 1)

# Maps task ID to (is_planned, is_overdue).
TEST_SET_TASKS = {
    **{f"caught {i}": (False, True) for i in range(3)},
    **{f"false alarm {i}": (False, False) for i in range(2)},
    **{f"quiet {i}": (True, False) for i in range(4)},
    "missed": (True, True),
}


def task(key, start, is_planned, is_overdue, **overrides):
    dates = {
        "start_date": start,
        "end_date": start + timedelta(10),
        "actual_end_date": start + timedelta(10 + is_overdue),
    }
    return {
        "id": key,
        "status": "completed",
        "is_planned": is_planned,
        **dates,
        **overrides,
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    train_tasks = [task(f"earlier {i}", EARLIER, i < 30, i >= 30) for i in range(40)]
    test_tasks = [
        task(task_id, LATER, *flags) for task_id, flags in TEST_SET_TASKS.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"), {TASKS: train_tasks + test_tasks}
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Outputs(spark, tmp_path_factory.mktemp("reviewed"))


@pytest.fixture(scope="module")
def review(spark, source, outputs):
    return model_score_review(
        spark, source, outputs.folder, thresholds=(0.1, 0.5, 0.9), boosting=ONE_TREE
    ).toArrow()


@pytest.fixture(params=["fitted", "saved"])
def model_options(request, outputs, review):
    if request.param == "fitted":
        yield {"boosting": ONE_TREE}
    else:
        with patch.object(
            RiskModel,
            "fit",
            side_effect=AssertionError("a saved model must not be refitted"),
        ):
            yield {"model": outputs.path(MODEL_OUTPUT)}


def test_review_reports_threshold_metrics_and_score_distribution(outputs, review):
    ranking_metrics = (17 / 24, 3 / 4 * 3 / 5 + 1 / 4 * 4 / 10)
    score_stats = (0, 0.5, (HIGH - 0.5) * (10 / 9) ** 0.5, LOW, LOW, 0.5, HIGH, HIGH)
    assert_rows_equal(
        review,
        [
            (
                0.1,
                10,
                4,
                4,
                6,
                0,
                0,
                10,
                0.4,
                1.0,
                8 / 14,
                0.4,
                *ranking_metrics,
                *score_stats,
            ),
            (
                0.5,
                10,
                4,
                3,
                2,
                1,
                4,
                5,
                0.6,
                0.75,
                6 / 9,
                0.7,
                *ranking_metrics,
                *score_stats,
            ),
            (
                0.9,
                10,
                4,
                0,
                0,
                4,
                6,
                0,
                0.0,
                0.0,
                0.0,
                0.6,
                *ranking_metrics,
                *score_stats,
            ),
        ],
    )
    assert [
        outputs.table(name).read().count()
        for name in (SCORES_TABLE, EVALUATION_TABLE, SCORE_DISTRIBUTION_TABLE)
    ] == [10, 3, 1]


def test_review_requires_both_classes(spark, empty_source):
    with pytest.raises(TrainingError, match="both classes"):
        model_score_review(spark, empty_source)


def test_scores_match_hand_computed_probabilities(spark, source, model_options):
    expected = [
        (task_id, int(is_overdue), LOW if is_planned else HIGH)
        for task_id, (is_planned, is_overdue) in TEST_SET_TASKS.items()
    ]
    assert_rows_equal(risk_scores(spark, source, **model_options), expected)


def test_only_predictive_feature_has_nonzero_importance(spark, source, model_options):
    other_features = enumerate(
        sorted({*BASE_FEATURES, "startcat_unknown"} - {"is_planned"}), start=2
    )
    expected = [
        ("is_planned", 1.0, 1),
        *[(name, 0.0, rank) for rank, name in other_features],
    ]
    assert_rows_equal(feature_importances(spark, source, **model_options), expected)


def test_error_analysis_reports_false_positives_and_negatives(
    spark, source, model_options
):
    feature_values = (LATER, "unknown", 10, 3, 0.0, 0.25, 0)
    false_positives = [
        (f"false alarm {i}", "false_positive", *feature_values, HIGH, True)
        for i in range(2)
    ]
    expected = [
        *false_positives,
        ("missed", "false_negative", *feature_values, LOW, True),
    ]
    assert_rows_equal(model_error_analysis(spark, source, **model_options), expected)


def test_backtest_reports_metrics_for_fitted_quarter(spark, source):
    backtest_df = risk_model_backtest(
        spark, source, as_of=date(2024, 7, 1), quarters=1, boosting=ONE_TREE
    )
    assert_rows_equal(backtest_df, [(LATER, 40, 10, 4, 17 / 24, 0.6, 0.75)])


def test_detects_drift_only_in_is_planned(spark, source, empty_source, outputs):
    drift_df = feature_drift(spark, source)
    assert_rows_equal(
        drift_df.filter("ks_distance > 0"), [("is_planned", 0.75, 0.5, 0.25)]
    )
    outputs.table("features").replace(feature_table(spark, source))
    assert_tables_equal(
        feature_drift(spark, empty_source, features=outputs.path("features")), drift_df
    )


def test_saved_model_persists_department_key(spark, tmp_path):
    tasks = [
        task(
            f"{position_id} {i}",
            LATER if i == 0 else EARLIER,
            True,
            position_id == "slow",
            position_id=position_id,
        )
        for position_id in ("slow", "quick")
        for i in range(5)
    ]
    positions = [
        {"id": position_id, "department_id": f"{position_id} department"}
        for position_id in ("slow", "quick")
    ]
    source = write_tables(tmp_path / "source", {TASKS: tasks, POSITIONS: positions})
    risk_training_run(
        spark,
        source,
        tmp_path,
        boosting=ONE_TREE,
        department_key=POSITION_DEPARTMENT_KEY,
    )
    assert_rows_equal(
        risk_scores(spark, source, model=tmp_path / MODEL_OUTPUT),
        [("slow 0", 1, HIGH), ("quick 0", 0, LOW)],
    )
