"""Tests that each validation check can fail without preventing the other checks from running."""

from datetime import date

from slipgauge.defaults import AS_OF
from slipgauge.jobs.validation import validation_suite
from slipgauge.plans.dataset.assembly import build_dataset
from slipgauge.plans.features.checkpoint import check_deadline_after_checkpoint
from slipgauge.sources import schemas
from slipgauge.sources.csv_files import export_csv
from slipgauge.sources.tables import FolderTables
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.tables import write_tables

INVALID_TABLES = {
    schemas.TASKS: [
        {"id": task_id, "position_id": "post", "department_id": "own"}
        for task_id in "ab"
    ],
    schemas.POSITIONS: [{"id": "post", "department_id": "other"}],
    schemas.SUBTASKS: [{"id": "orphan", "task_id": "gone"}, {"id": "loose"}],
}


def test_reports_all_export_source_and_feature_violations(spark, tmp_path):
    source = write_tables(tmp_path / "source", INVALID_TABLES)
    dataset_df = build_dataset(FolderTables(spark, source), AS_OF)
    export_csv(
        dataset_df.unionByName(dataset_df.filter("task_id = 'a'")), tmp_path / "export"
    )
    feature_cols = ["task_weight", "actual_end_date", "stored_overdue"]
    assert_rows_equal(
        validation_suite(
            spark,
            source,
            export=tmp_path / "export",
            conflict_budget=1,
            inputs=feature_cols,
        ),
        [
            ("one_row_per_task", 1, 0, False),
            ("label_complete", 3, 0, False),
            ("department_conflicts", 2, 1, False),
            ("no_orphaned_subtasks", 1, 0, False),
            ("no_leaking_features", 2, 0, False),
            ("runway", 0, 0, True),
        ],
    )


def test_deadline_on_prediction_date_fails_check(spark):
    rows = [(date(2024, 1, 8), date(2024, 1, 8)), (date(2024, 1, 9), date(2024, 1, 8))]
    tasks_df = create_df(spark, "planned_end_date date, prediction_date date", rows)
    assert_rows_equal(
        check_deadline_after_checkpoint(tasks_df), [("runway", 1, 0, False)]
    )
