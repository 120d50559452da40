"""Tests for the full analysis job and the downstream jobs that read its outputs."""

import pytest

from slipgauge.defaults import AS_OF
from slipgauge.jobs.analysis import full_analysis_run
from slipgauge.jobs.dataset import DATASET_EXPORT
from slipgauge.jobs.risk import (
    MODEL_OUTPUT,
    active_task_risk,
    review_scores,
    risk_training_run,
)
from slipgauge.model.risk import Boosting, RiskModel
from slipgauge.plain_sql import load_statement, list_statement_names
from slipgauge.sources.csv_files import export_csv, load_csv
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import DATASET
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
)

SMALL_BOOSTING_CONFIG = Boosting(trees=3)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Outputs(spark, tmp_path_factory.mktemp("analysis"))


@pytest.fixture(scope="module", autouse=True)
def summary(spark, messy_source, outputs):
    return full_analysis_run(
        spark, messy_source, outputs.folder, boosting=SMALL_BOOSTING_CONFIG
    ).collect()


@pytest.fixture(scope="module")
def scores(outputs, summary):
    return {
        task_id: (label, score)
        for task_id, label, score in outputs.table("risk_scores").read().collect()
    }


def test_output_tables_match_reference_sql(messy_source, outputs, summary):
    stages = [stage for _, stage, _ in summary]
    expected_counts = {
        "audit": 2,
        "dataset": 2,
        "indicators": 3,
        "exploration": 5,
        "features": 4,
        "model": 3,
    }
    assert {stage: stages.count(stage) for stage in stages} == expected_counts
    for name, _, row_count in summary:
        assert outputs.table(name).read().count() == row_count > 0
        if name in list_statement_names():
            assert_tables_equal(
                outputs.table(name).read(), run_sql(messy_source, load_statement(name))
            )


def test_csv_export_matches_dataset(spark, outputs):
    assert_tables_equal(
        load_csv(spark, outputs.path(DATASET_EXPORT), DATASET),
        outputs.table(DATASET.name).read(),
    )


def test_metrics_and_error_analysis_match_published_scores(outputs, scores):
    report = outputs.table("risk_training_run").read().collect()
    assert sorted(row.threshold for row in report) == [0.1, 0.4, 0.6, 0.9]
    for row in report:
        flagged_labels = [
            label for label, score in scores.values() if score >= row.threshold
        ]
        assert (row.correctly_flagged_overdue, row.review_workload) == (
            sum(flagged_labels),
            len(flagged_labels),
        )
        assert (row.test_rows, row.test_overdue) == (
            len(scores),
            row.correctly_flagged_overdue + row.missed_overdue,
        )
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(scores.values()), abs=0.0005
        )

    error_kinds = {1: "false_negative", 0: "false_positive"}
    misclassified = [
        (task_id, error_kinds[label])
        for task_id, (label, score) in scores.items()
        if label != (score >= 0.4)
    ]
    assert_rows_equal(
        outputs.table("model_error_analysis").read().select("task_id", "error_kind"),
        misclassified,
    )


def test_review_scores_evaluates_published_scores(spark, messy_source, outputs, scores):
    assert (
        review_scores(spark, messy_source, outputs.folder)
        .filter("row_count > 0")
        .count()
        == 6
    )
    report = outputs.table("score_evaluation_report").read().first()
    assert report.average_precision == pytest.approx(
        brute_force.average_precision(scores.values())
    )
    for name in (
        "score_summary",
        "score_calibration",
        "department_ranking_metrics",
        "approx_score_metrics",
    ):
        assert sum(row.cases for row in outputs.table(name).read().collect()) == len(
            scores
        )


@pytest.mark.parametrize("saved", [True, False], ids=["saved model", "refitted model"])
def test_active_task_scores_match_test_set_scores(
    spark, messy_source, outputs, scores, tmp_path, saved
):
    model_path = outputs.path(MODEL_OUTPUT) if saved else None
    risk_df = active_task_risk(
        spark, messy_source, tmp_path, model=model_path, boosting=SMALL_BOOSTING_CONFIG
    )
    active_filter = f"status != 'completed' AND DATE '{AS_OF}' BETWEEN prediction_date AND planned_end_date"
    active_tasks = {
        row.task_id: row
        for row in outputs.table("feature_table").read().filter(active_filter).collect()
    }
    assert active_tasks
    expected = [
        (task_id, (row.planned_end_date - AS_OF).days)
        for task_id, row in active_tasks.items()
    ]
    assert_rows_equal(risk_df.select("task_id", "days_to_deadline"), expected)
    assert risk_df.filter("flagged != (predicted_proba >= 0.4D)").isEmpty()
    actual_scores = dict(risk_df.select("task_id", "predicted_proba").collect())
    test_set_ids = [
        task_id
        for task_id, row in active_tasks.items()
        if task_id in scores and row.task_weight is not None
    ]
    assert test_set_ids
    assert [actual_scores[task_id] for task_id in test_set_ids] == [
        scores[task_id][1] for task_id in test_set_ids
    ]
    assert_tables_equal(
        Outputs(spark, tmp_path).table("review_list").read(), risk_df.filter("flagged")
    )


def test_training_reads_labels_from_export(
    spark, messy_source, outputs, scores, tmp_path
):
    dataset_df = outputs.table(DATASET.name).read()
    export_csv(
        dataset_df.withColumn("calculated_overdue", ~dataset_df.calculated_overdue),
        tmp_path / "export",
    )
    risk_training_run(
        spark,
        messy_source,
        tmp_path,
        export=tmp_path / "export",
        boosting=SMALL_BOOSTING_CONFIG,
    )
    training_outputs = Outputs(spark, tmp_path)
    labels_df = (
        training_outputs.table("risk_scores").read().select("task_id", "actual_overdue")
    )
    assert_rows_equal(
        labels_df, [(task_id, 1 - label) for task_id, (label, _) in scores.items()]
    )
    importances_df = RiskModel.load(
        spark, training_outputs.path(MODEL_OUTPUT)
    ).importances(spark)
    assert_rows_equal(
        training_outputs.table("feature_importances").read(),
        to_sorted_rows(importances_df),
    )
