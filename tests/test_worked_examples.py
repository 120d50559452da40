"""Tests of the business rules against hand-computed results for eight tasks, independent of the reference SQL."""

from datetime import date

import pytest

from slipgauge.jobs.dataset import analytical_dataset
from slipgauge.plans.dataset.tasks import overdue_label
from slipgauge.plans.features.checkpoint import eligible_population, feature_table
from slipgauge.plans.features.split import time_split
from slipgauge.plans.indicators import performance
from slipgauge.plans.indicators.trends import daily_overdue_backlog
from slipgauge.plans.quality.consistency import overdue_consistency
from slipgauge.sources import schemas
from tests.support.compare import assert_rows_equal
from tests.support.tables import utc_timestamp, write_tables

AS_OF = date(2024, 2, 1)

# Fields: id, position_id, status, the DATE_COLUMNS, updated_date, is_overdue. Dates are MM-DD in 2024.
TASKS = [
    ("1", "ops", "completed", "01-01", "01-20", "01-01", "01-20", "01-25", False),
    ("2", "ops", "completed", "01-01", "01-09", "01-08", "01-12", "01-12", False),
    ("3", "ops", "completed", "01-01", "01-08", None, None, "01-09", True),
    ("4", "ops", "in_progress", "01-08", "01-31", "01-16", None, "01-16", False),
    ("5", "data", "in_progress", "01-02", "02-01", None, None, "01-02", True),
    ("6", "data", None, "01-01", "01-08", None, None, "01-01", False),
    ("7", "ops", "in_progress", "01-20", "01-05", None, None, "01-20", None),
    ("8", None, "completed", "01-03", "01-20", "01-02", "01-24", "01-24", True),
]
DATE_COLUMNS = ("start_date", "end_date", "actual_start_date", "actual_end_date")


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    tasks = [
        {"id": key, "position_id": position, "status": status, "is_overdue": is_overdue}
        | {
            column: day and date.fromisoformat(f"2024-{day}")
            for column, day in zip(DATE_COLUMNS, days, strict=True)
        }
        | {"updated_date": utc_timestamp(f"2024-{updated_day}")}
        for key, position, status, *days, updated_day, is_overdue in TASKS
    ]
    subtask_statuses = {"a": "completed", "b": "completed", "c": None}
    history_dates = ["2024-01-07", "2024-01-08", "2024-01-08 00:00:00.000001"]
    rows_by_table = {
        schemas.TASKS: tasks + tasks[:2],
        schemas.POSITIONS: 2
        * [
            {"id": key, "department_id": key, "user_id": "user"}
            for key in ("ops", "data")
        ],
        schemas.DEPARTMENTS: 2
        * [{"id": key, "department_name": key.title()} for key in ("ops", "data")],
        schemas.SUBTASKS: 2
        * [
            {"id": key, "task_id": "1", "status": status}
            for key, status in subtask_statuses.items()
        ],
        schemas.HISTORY: [
            {
                "history_id": history_id,
                "history_relation_id": "1",
                "history_date": utc_timestamp(history_date),
                "history_type": "~",
            }
            for history_id, history_date in enumerate(history_dates)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_overdue_labels(spark, source):
    labels = dict(
        overdue_label(spark, source, AS_OF)
        .select("task_id", "calculated_overdue")
        .collect()
    )
    assert labels == {
        "1": False,
        "2": True,
        "3": True,
        "4": True,
        "5": False,
        "6": None,
        "7": True,
        "8": True,
    }


def test_open_task_becomes_overdue_the_day_after_deadline(spark, source):
    assert (
        overdue_label(spark, source, date(2024, 2, 2))
        .filter("task_id = '5'")
        .first()
        .calculated_overdue
    )


def test_org_kpis(spark, source):
    assert_rows_equal(
        performance.org_kpis(spark, source, AS_OF),
        [(8, 4, 3, 5, 0, 0, 50.0, 25.0, 62.5, 3.5)],
    )


def test_null_flag_or_label_counts_as_neither_match_nor_mismatch(spark, source):
    assert_rows_equal(
        overdue_consistency(spark, source, AS_OF).filter("date_source = 'all'"),
        [("all", 8, 1, 2, 3, 5, 3)],
    )


def test_department_kpis_are_sorted_by_overdue_rate_descending(spark, source):
    kpis_df = performance.department_kpis(spark, source, AS_OF)
    actual = kpis_df.select(
        "department_name", "total_tasks", "overdue_rate", "on_time_completion_rate"
    ).collect()
    assert actual == [("Ops", 5, 80.0, 33.3), ("Data", 2, 0.0, None)]


def test_avg_delay_includes_tasks_without_department(spark, source):
    assert performance.department_avg_delay(spark, source).collect() == [
        (None, 1, 4.0),
        ("Ops", 1, 3.0),
    ]


def test_ranking_includes_department_with_exactly_min_tasks(spark, source):
    assert_rows_equal(
        performance.department_overdue_ranking(spark, source, AS_OF, min_tasks=5),
        [("Ops", 1, 5, 80.0)],
    )


def test_backlog_includes_task_through_its_completion_date(spark, source):
    backlog = dict(
        daily_overdue_backlog(spark, source, AS_OF)
        .select("backlog_date", "backlog_tasks")
        .collect()
    )
    assert [backlog.get(date(2024, 1, day)) for day in (5, 6, 8, 9, 10, 12, 13)] == [
        None,
        1,
        1,
        2,
        2,
        2,
        1,
    ]
    assert (max(backlog), backlog[AS_OF]) == (AS_OF, 2)


def test_child_counts_and_null_employee_id_for_unmatched_user(spark, source):
    dataset_df = analytical_dataset(spark, source, as_of=AS_OF).filter(
        "task_id IN ('1', '2')"
    )
    count_columns = [
        "num_subtasks",
        "num_completed_subtasks",
        "subtask_completion_pct",
        "num_revisions",
    ]
    assert_rows_equal(
        dataset_df.select("employee_id", *count_columns),
        [(None, 3, 2, 0.667, 3), (None, 0, 0, None, 0)],
    )


def test_checkpoint_features(spark, source):
    features_df = feature_table(spark, source, AS_OF)
    assert_rows_equal(
        features_df.select(
            "task_id",
            "started_late_cat",
            "employee_active_workload",
            "num_revisions_before_pred",
        ),
        [
            ("1", "on_time", 3, 2),
            ("2", "late", 3, 0),
            ("4", "unknown", 1, 0),
            ("5", "unknown", 1, 0),
            ("8", "on_time", None, 0),
        ],
    )


def test_later_checkpoint_has_fewer_eligible_tasks_and_more_known_starts(spark, source):
    eligible_df = eligible_population(spark, source, horizon_days=19)
    actual_df = eligible_df.select(
        "task_id", "days_remaining_at_pred", "started_late_cat"
    )
    assert_rows_equal(actual_df, [("4", 4, "late"), ("5", 11, "unknown")])


@pytest.mark.parametrize(
    ("share", "cutoff", "training"), [(0.8, 8, 4), (0.4, 2, 2), (0.2, 1, 0)]
)
def test_time_split(spark, source, share, cutoff, training):
    split_rows = time_split(spark, source, share).collect()
    assert {row.cutoff_date for row in split_rows} == {date(2024, 1, cutoff)}
    assert sum(row.split == "train" for row in split_rows) == training
