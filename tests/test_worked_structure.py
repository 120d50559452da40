"""Check joins against hand-computed results for a small hierarchy and organisation, independently of any SQL."""

from datetime import date
from decimal import Decimal

import pytest

from slipgauge.plans.dataset.children import revision_rollup, subtask_rollup
from slipgauge.plans.dataset.hierarchy import bridge_pick_one, hierarchy_join
from slipgauge.plans.dataset.organisation import org_join
from slipgauge.plans.features.split import (
    POSITION_DEPARTMENT_KEY,
    department_target_encoding,
)
from slipgauge.plans.indicators.exploration import cross_department_impact
from slipgauge.plans.indicators.strategy import goal_kpis
from slipgauge.plans.quality.consistency import (
    department_consistency,
    zero_weight_check,
)
from slipgauge.plans.quality.fanout import join_fanout
from slipgauge.plans.quality.profiles import key_profile
from slipgauge.plans.quality.records import missing_assignments, parent_child_violations
from slipgauge.sources import schemas
from tests.support.compare import assert_rows_equal
from tests.support.tables import utc_timestamp, make_rows, write_tables

# Fields: task ID, activity ID, position ID, department ID, status, planned start day, actual end day, weight.
# Days are in January 2024. All tasks are due on the 20th, so tasks 2, 3 and 5 are overdue.
TASKS = [
    ("1", "shared", "clerk", "ops", "completed", 1, 20, 0),
    ("2", "shared", "clerk", "data", "completed", 2, 24, 5),
    ("3", "single", "analyst", None, "in_progress", 3, None, 0),
    ("4", "gone", "stray", "closed", "completed", 4, 18, None),
    ("5", None, None, "ops", "on_hold", 5, None, 2),
]


def january_date(day):
    return day and date(2024, 1, day)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    tasks = [
        {
            "id": task_id,
            "major_activity_id": activity,
            "position_id": position,
            "department_id": dept,
            "status": status,
        }
        | {
            "start_date": january_date(start),
            "end_date": january_date(20),
            "actual_end_date": january_date(end),
        }
        | {"weight": None if weight is None else Decimal(weight)}
        | {
            "derived_from_cross_department_assignment_id": (
                "request" if task_id == "2" else None
            )
        }
        for task_id, activity, position, dept, status, start, end, weight in TASKS
    ]
    positions = [
        ("clerk", "ops", "left"),
        ("analyst", "data", None),
        ("stray", "closed", "nobody"),
    ]
    ksi_goals = [
        ("k1", "grow"),
        ("k1", "grow"),
        ("k1", "save"),
        ("k2", "save"),
        ("k2", "dropped"),
    ]
    subtasks = [
        ("open", "1", "in_progress", None),
        ("overlong", "1", "completed", january_date(21)),
        ("no status", "2", None, january_date(20)),
        ("orphan", "9", "completed", None),
        ("loose", None, "completed", None),
    ]
    revision = {
        "history_id": 1,
        "history_relation_id": "3",
        "history_date": utc_timestamp("2024-01-01"),
        "history_type": "+",
    }
    tables = {
        schemas.TASKS: tasks + tasks[:1],
        schemas.ACTIVITIES: 2
        * make_rows("id kpi_id", ("shared", "p1"), ("single", "p2")),
        schemas.KPIS: make_rows("id milestone_id", ("p1", "m1"), ("p2", "m2")),
        schemas.MILESTONES: make_rows("id ksi_id", ("m1", "k1"), ("m2", "k2")),
        schemas.KSIS: make_rows(
            "id ksi_name", ("k1", "first"), ("k2", "second"), ("k2", "second, renamed")
        ),
        schemas.KSI_GOALS: make_rows("ksi_id goal_id", *ksi_goals),
        schemas.GOALS: 2
        * make_rows(
            "id goal_name", ("grow", "Grow"), ("save", "Save"), ("idle", "Idle")
        ),
        schemas.POSITIONS: 2 * make_rows("id department_id user_id", *positions),
        schemas.DEPARTMENTS: 2
        * make_rows("id department_name", ("ops", "Ops"), ("data", "Data")),
        schemas.USERS: make_rows(
            "id is_active current_position_id",
            ("left", False, "clerk"),
            ("new", True, "unknown"),
        ),
        schemas.SUBTASKS: 2 * make_rows("id task_id status end_date", *subtasks),
        schemas.HISTORY: [revision, revision],
    }
    return write_tables(tmp_path_factory.mktemp("structure"), tables)


def test_hierarchy_join_returns_nulls_for_unmatched_foreign_keys(spark, source):
    shared_ancestors = ("shared", "p1", "m1", "k1", "grow")
    null_ancestors = (None,) * 5
    expected = [
        ("1", *shared_ancestors),
        ("2", *shared_ancestors),
        ("3", "single", "p2", "m2", "k2", "save"),
    ]
    assert_rows_equal(
        hierarchy_join(spark, source),
        [*expected, ("4", *null_ancestors), ("5", *null_ancestors)],
    )


def test_bridge_selects_one_goal_per_initiative(spark, source):
    assert_rows_equal(
        bridge_pick_one(spark, source), [("k1", "grow", 2), ("k2", "dropped", 2)]
    )


def test_org_join_resolves_department_via_position(spark, source):
    assert_rows_equal(
        org_join(spark, source).drop("position_name"),
        [
            *[(task_id, "ops", "Ops", "clerk", "left") for task_id in "12"],
            ("3", "data", "Data", "analyst", None),
            ("4", None, None, "stray", None),
            ("5", None, None, None, None),
        ],
    )


def test_rollups_deduplicate_subtasks_but_not_revisions(spark, source):
    without_subtasks = [(task_id, 0, 0, None) for task_id in "345"]
    assert_rows_equal(
        subtask_rollup(spark, source),
        [("1", 2, 1, 0.5), ("2", 1, 0, 0.0), *without_subtasks],
    )
    assert_rows_equal(
        revision_rollup(spark, source),
        [(task_id, 2 * (task_id == "3")) for task_id in "12345"],
    )


def test_join_fanout_counts_rows_after_each_join(spark, source):
    assert_rows_equal(
        join_fanout(spark, source),
        [
            *[
                (join_step, 3 * 2 + 2 + 2, 5)
                for join_step in ("major_activity", "kpi", "milestone")
            ],
            ("ksi", 6 + 2 * 2 + 2, 5),
            ("ksi_goals", 6 * 3 + 4 * 2 + 2, 8),
            ("goal", 18 * 2 + 4 * 2 + 4 + 2, 8),
            ("position", 5 * 2 + 1, 5),
            *[(join_step, 8 * 2 + 2 + 1, 5) for join_step in ("department", "user")],
        ],
    )


def test_goal_kpis_count_task_toward_every_goal_of_its_initiative(spark, source):
    assert_rows_equal(
        goal_kpis(spark, source),
        [
            ("grow", "Grow", 2, 2, 2, 1, 100.0, 50.0),
            ("save", "Save", 3, 2, 2, 2, 66.7, 66.7),
            ("idle", "Idle", 0, 0, 0, 0, None, None),
        ],
    )


def test_department_consistency_compares_task_and_position_departments(spark, source):
    assert_rows_equal(department_consistency(spark, source), [(5, 1, 1, 1, 1, 1)])


def test_detects_parent_child_violations(spark, source):
    assert_rows_equal(
        parent_child_violations(spark, source),
        [
            ("completed_task_incomplete_subtasks", "1", "1"),
            *[("task_invalid_major_activity", task_id, task_id) for task_id in "45"],
            ("subtask_outside_parent_range", "overlong", "1"),
            ("orphaned_subtasks", "orphan", "9"),
        ],
    )


def test_detects_missing_assignments(spark, source):
    assert_rows_equal(
        missing_assignments(spark, source),
        [
            ("tasks_without_position", "5"),
            *[("tasks_assigned_to_inactive_users", task_id) for task_id in "12"],
            ("positions_without_users", "analyst"),
            ("users_without_valid_position", "new"),
        ],
    )


def test_key_profile_distinguishes_exact_duplicates_from_conflicting_versions(
    spark, source
):
    profile_df = key_profile(spark, source).filter(
        "table_name IN ('tasks_task', 'tasks_ksi')"
    )
    assert_rows_equal(
        profile_df, [("tasks_task", 6, 5, 5, 0), ("tasks_ksi", 3, 2, 3, 1)]
    )


def test_target_encoding_supports_task_or_position_department(spark, source):
    by_task_df = department_target_encoding(spark, source).drop("split")
    expected_by_task = [
        ("1", "ops", 0.0),
        ("2", "data", 1.0),
        ("3", None, 0.5),
        ("4", "closed", 0.0),
        ("5", "ops", 0.0),
    ]
    assert_rows_equal(by_task_df, [(*row, row[1] is None) for row in expected_by_task])
    by_position_df = department_target_encoding(
        spark, source, department_key=POSITION_DEPARTMENT_KEY
    ).drop("split")
    expected_by_position = [
        ("1", "ops", 0.5),
        ("2", "ops", 0.5),
        ("3", "data", 1.0),
        ("4", "closed", 0.0),
        ("5", None, 0.5),
    ]
    assert_rows_equal(
        by_position_df, [(*row, row[1] is None) for row in expected_by_position]
    )


def test_cross_department_impact_compares_cross_department_and_internal_tasks(
    spark, source
):
    expected = [
        ("Ops", False, 1, 0, 0.0, None),
        ("Ops", True, 1, 1, 100.0, 4.0),
        ("Data", False, 1, 1, 100.0, None),
    ]
    assert_rows_equal(cross_department_impact(spark, source), expected)


def test_zero_weight_check_compares_zero_nonzero_and_null_weights(spark, source):
    expected = [
        ("zero", 2, 18.0, 50.0, 100.0),
        ("set", 2, 16.5, 100.0, 100.0),
        ("missing", 1, 16.0, 0.0, 100.0),
    ]
    assert_rows_equal(zero_weight_check(spark, source), expected)
