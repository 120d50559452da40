"""Test holdout performance on the sample tables, the backtest and the refined feature set."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from slipgauge.model.backtest import risk_model_backtest
from slipgauge.model.matrix import build_feature_matrix
from slipgauge.model.refinement import refined_risk_model, with_candidate_features
from slipgauge.model.risk import Boosting
from slipgauge.model.training import risk_scores
from slipgauge.plain_sql import load_statement
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import split_at_cutoff
from slipgauge.sources import schemas
from slipgauge.sources.tables import FolderTables
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.tables import write_tables

SMALL_BOOSTING_CONFIG = Boosting(trees=10)


@pytest.fixture(scope="module")
def labelled(sample_source):
    return run_sql(
        sample_source,
        f"FROM ({load_statement('checkpoint_tasks')}) WHERE overdue IS NOT NULL",
    ).to_pandas()


def start_state_auc(train_pdf, test_pdf):
    """Return the ROC-AUC of a baseline that scores each task by the training overdue rate of its start state."""
    overdue_rates = train_pdf.groupby("start_state")["overdue"].mean()
    return brute_force.roc_auc(
        zip(
            test_pdf["overdue"], test_pdf["start_state"].map(overdue_rates), strict=True
        )
    )


def test_full_model_auc_is_competitive_with_start_state_baseline(
    spark, sample_source, labelled
):
    train_pdf = labelled[labelled["split"] == "train"]
    test_pdf = labelled[labelled["split"] == "test"]
    scores_df = risk_scores(spark, sample_source)
    assert_rows_equal(
        scores_df.drop("predicted_proba"),
        zip(test_pdf["id"], test_pdf["overdue"].astype(int), strict=True),
    )
    assert (
        brute_force.roc_auc(scores_df.drop("task_id").collect())
        >= start_state_auc(train_pdf, test_pdf) - 0.05
    )


def test_backtest_evaluates_each_quarter_on_its_own_tasks(
    spark, sample_source, labelled
):
    quarter_starts = [
        date(2025, 10, 1),
        date(2026, 1, 1),
        date(2026, 4, 1),
        date(2026, 7, 1),
    ]
    backtest_rows = sorted(
        risk_model_backtest(
            spark, sample_source, boosting=SMALL_BOOSTING_CONFIG
        ).collect()
    )
    for row, start, end in zip(
        backtest_rows, quarter_starts[:-1], quarter_starts[1:], strict=True
    ):
        train_pdf = labelled[labelled["start_date"] < start]
        test_pdf = labelled[
            labelled["start_date"].between(start, end, inclusive="left")
        ]
        assert row[:4] == (
            start,
            len(train_pdf),
            len(test_pdf),
            test_pdf["overdue"].sum(),
        )
        assert row.roc_auc >= start_state_auc(train_pdf, test_pdf) - 0.05


def test_backtest_metrics_are_null_without_both_classes(spark, empty_source):
    backtest_df = risk_model_backtest(
        spark, empty_source, as_of=date(2025, 2, 14), quarters=1
    )
    assert_rows_equal(backtest_df, [(date(2024, 10, 1), 0, 0, 0, None, None, None)])


def test_refined_features_improve_holdout_auc(spark, sample_source):
    rows = {
        row.model: row
        for row in refined_risk_model(
            spark, sample_source, boosting=SMALL_BOOSTING_CONFIG
        ).collect()
    }
    feature_counts = {name: row.num_inputs for name, row in rows.items()}
    assert feature_counts == {"original": 11, "refined_context_only": 13, "refined": 14}
    assert (
        len(
            {(row.train_rows, row.test_rows, row.test_overdue) for row in rows.values()}
        )
        == 1
    )
    assert (
        rows["refined"].roc_auc_gain
        == rows["refined"].roc_auc - rows["original"].roc_auc
        > 0
    )


def test_candidate_features_match_hand_computed_values(spark, tmp_path, at_any_size):
    def make_task(task_id, month, days_late, **overrides):
        dates = {"start_date": date(2024, month, 1), "end_date": date(2024, month, 20)}
        completion_fields = {
            "status": "completed",
            "actual_end_date": date(2024, month, 20 + days_late),
        }
        return {
            "id": task_id,
            "position_id": "post",
            "major_activity_id": "activity",
            **dates,
            **completion_fields,
            **overrides,
        }

    rows = {
        schemas.TASKS: [
            make_task("first", 1, 4),
            make_task("second", 2, 0, actual_start_date=date(2024, 2, 9)),
            make_task("tested", 3, 9, actual_start_date=date(2024, 3, 8)),
            make_task("tested later", 4, 9),
            make_task("unplaced", 4, 9, position_id=None, major_activity_id="gone"),
        ],
        schemas.POSITIONS: [{"id": "post", "department_id": "ops"}],
        schemas.ACTIVITIES: [{"id": "activity", "kpi_id": "kpi"}],
    }
    tables = FolderTables(spark, write_tables(tmp_path, rows))
    matrix = with_candidate_features(
        build_feature_matrix(
            split_at_cutoff(feature_table(spark, tables), date(2024, 3, 1))
        ),
        tables,
    )
    feature_cols = [
        "start_never_recorded",
        "started_after_checkpoint",
        "dept_delay_variance",
        "activity_overdue_rate",
    ]
    assert_rows_equal(
        matrix.rows.select(
            "task_id", *[F.col(name).cast("double") for name in feature_cols]
        ),
        [
            ("first", 1, 0, 8, 0.5),
            ("second", 0, 1, 8, (1 + 10 * (1 + 10 * 0.5) / 11) / 11),
            ("tested", 0, 0, 8, 0.5),
            ("tested later", 1, 0, 8, 0.5),
            ("unplaced", 1, 0, 8, 0.5),
        ],
    )
