"""Tests of the business rules against hand-computed results for short histories, independent of the reference SQL.

Day numbers refer to January 2024. By default, a task is planned from the 1st to the 20th, which puts its prediction
checkpoint on the 8th. All users are fictional.
"""

from datetime import date, timedelta

import pytest

from slipgauge.jobs.quality import LEAKAGE_TASKS_TABLE, feature_leakage_audit
from slipgauge.plans.features.hindsight import (
    task_state_at_checkpoint,
    workload_without_hindsight,
)
from slipgauge.plans.features.refined import refined_risk_inputs
from slipgauge.plans.history.changes import deadline_changes, history_reconciliation
from slipgauge.plans.history.recovery import (
    completion_date_recovery,
    employee_at_assignment,
)
from slipgauge.sources import schemas
from slipgauge.sources.published import Outputs
from tests.support.compare import assert_rows_equal
from tests.support.tables import utc_timestamp, write_tables


def day(day_number: int | None) -> date | None:
    return day_number and date(2024, 1, day_number)


def timestamp_for_day(day_number: float):
    return utc_timestamp("2023-12-31") + timedelta(days=day_number)


class ScenarioBuilder:
    """Builder for a scenario's source tables. Initially, Ann holds position ``desk`` and Bob holds ``other``."""

    def __init__(self, folder):
        self._folder = folder
        self._rows = {
            table: [] for table in (*schemas.SOURCE_TABLES, *schemas.EXTRA_TABLES)
        }
        for position, user in (("desk", "ann"), ("other", "bob")):
            self.add(
                schemas.POSITIONS,
                id=position,
                user_id=user,
                department_id=f"{position} department",
            )
            self.hand_over(position, 0, user)

    def add(self, table, **row):
        self._rows[table].append(row)

    def task(
        self,
        key,
        status="in_progress",
        end=20,
        position="desk",
        start=1,
        **extra_fields,
    ):
        planned_dates = {"start_date": day(start), "end_date": day(end)}
        self.add(
            schemas.TASKS,
            id=key,
            status=status,
            position_id=position,
            **planned_dates,
            **extra_fields,
        )

    def save(
        self,
        key,
        when,
        status="in_progress",
        end=20,
        position="desk",
        kind="~",
        started=None,
    ):
        history_id = len(self._rows[schemas.HISTORY])
        metadata = {
            "history_id": history_id,
            "history_relation_id": key,
            "history_date": timestamp_for_day(when),
            "history_type": kind,
        }
        self.add(
            schemas.HISTORY,
            **metadata,
            status=status,
            end_date=day(end),
            position_id=position,
        )
        self.add(
            schemas.SAVED_STARTS, history_id=history_id, actual_start_date=day(started)
        )

    def saved_task(self, key, **kwargs):
        self.task(key, **kwargs)
        self.save(key, 1, **kwargs)

    def hand_over(self, position, when, user, kind="~"):
        metadata = {
            "history_id": len(self._rows[schemas.POSITION_HISTORY]),
            "history_date": timestamp_for_day(when),
            "history_type": kind,
        }
        self.add(
            schemas.POSITION_HISTORY,
            **metadata,
            history_relation_id=position,
            user_id=user,
        )

    def source(self):
        """Write the tables with every row duplicated and return the source path."""
        return write_tables(
            self._folder, {table: 2 * rows for table, rows in self._rows.items()}
        )


@pytest.fixture
def story(spark, tmp_path):
    return ScenarioBuilder(tmp_path / "source")


def test_checkpoint_state_uses_latest_revision_as_of_midnight(spark, story):
    for key in ("at midnight", "just after", "tied", "deleted", "restored"):
        story.saved_task(key)
    story.task("entered late")
    story.save("entered late", 9)
    story.save("at midnight", 8, end=15, position="other", started=3)
    story.save("just after", 8.00001, "completed")
    story.save("tied", 1, "on_hold")
    story.save("deleted", 5, kind="-", started=2)
    story.save("restored", 6, None, end=None, kind="+")
    story.save("restored", 5, kind="-")
    assert_rows_equal(
        task_state_at_checkpoint(spark, story.source()).drop("prediction_date"),
        [
            (
                "at midnight",
                "present",
                "in_progress",
                day(15),
                "other",
                day(3),
                5,
                True,
            ),
            ("just after", "present", "in_progress", day(20), "desk", None, 0, False),
            ("tied", "present", "on_hold", day(20), "desk", None, 0, False),
            ("deleted", "deleted", None, None, None, None, None, None),
            ("restored", "present", None, None, "desk", None, None, False),
            ("entered late", "unsaved", None, None, None, None, None, None),
        ],
    )


def test_workload_counts_other_tasks_by_point_in_time_state(spark, story):
    # Each case has its own position. Values: revisions of a second task there, expected (open, scheduled, past-due) counts.
    cases = {
        "running": ([{"when": 1}], (1, 1, 0)),
        "due that day": ([{"when": 1, "end": 8}], (1, 1, 0)),
        "open past its deadline": ([{"when": 1, "end": 5}], (1, 0, 1)),
        "finished late": (
            [{"when": 1, "end": 5}, {"when": 12, "end": 5, "status": "completed"}],
            (1, 0, 1),
        ),
        "finished before": (
            [{"when": 1}, {"when": 7.9, "status": "completed"}],
            (0, 0, 0),
        ),
        "reopened": (
            [{"when": 1, "status": "completed"}, {"when": 4, "status": None}],
            (1, 1, 0),
        ),
        "deadline moved before": (
            [{"when": 1, "end": 5}, {"when": 6, "end": 25}],
            (1, 1, 0),
        ),
        "deadline moved after": (
            [{"when": 1, "end": 5}, {"when": 9, "end": 25}],
            (1, 0, 1),
        ),
        "no deadline": ([{"when": 1, "end": None}], (1, 0, 0)),
        "given away before": (
            [{"when": 1}, {"when": 6, "position": "other"}],
            (0, 0, 0),
        ),
        "given away after": (
            [{"when": 1}, {"when": 9, "position": "other"}],
            (1, 1, 0),
        ),
        "taken over after": (
            [{"when": 1, "position": "other"}, {"when": 9}],
            (0, 0, 0),
        ),
        "entered later": ([{"when": 8.5}], (0, 0, 0)),
        "deleted": ([{"when": 1}, {"when": 2, "kind": "-"}], (0, 0, 0)),
    }
    for case, (revisions, _) in cases.items():
        story.hand_over(case, 0, f"holder of {case}")
        story.saved_task(case, position=case)
        story.task(f"beside {case}", end=2, position=None)
        for revision in revisions:
            story.save(f"beside {case}", **{"position": case} | revision)
    expected = [
        (case, f"holder of {case}", day(8), *counts)
        for case, (_, counts) in cases.items()
    ]
    assert_rows_equal(workload_without_hindsight(spark, story.source()), expected)


def test_workload_is_attributed_to_position_holder_at_checkpoint(spark, story):
    story.hand_over("other", 5, "ann")
    story.hand_over("desk", 9, "cat")
    story.hand_over("closed", 0, "ann")
    story.hand_over("closed", 3, "ann", kind="-")
    for key, position in [
        ("a", "desk"),
        ("b", "other"),
        ("c", "other"),
        ("d", "closed"),
        ("e", None),
    ]:
        story.saved_task(key, position=position)
    story.saved_task("done", status="completed")
    actual_df = workload_without_hindsight(spark, story.source()).select(
        "task_id", "employee_id", "open_tasks"
    )
    assert_rows_equal(
        actual_df,
        [
            *[(key, "ann", 2) for key in "abc"],
            ("d", None, None),
            ("e", None, None),
            ("done", "ann", 3),
        ],
    )


def test_leakage_audit_detects_each_leakage_type_and_lists_affected_tasks(
    spark, story, tmp_path
):
    on_time_fields = {
        "status": "completed",
        "actual_end_date": day(6),
        "position": None,
    }
    story.task("unsaved", **on_time_fields)
    story.task("done early", **on_time_fields)
    story.save("done early", 6, "completed", position=None)
    story.task("extended", position=None)
    story.save("extended", 1, end=8, position=None)
    story.task("start entered late", actual_start_date=day(1))
    story.save("start entered late", 1)
    story.task("finished since", "completed", actual_end_date=day(25))
    story.save("finished since", 1)
    story.task("unlabelled", status=None, position=None)
    assert_rows_equal(
        feature_leakage_audit(spark, story.source(), tmp_path / "output"),
        [
            ("not_on_record", 5, 1, 0.0, 3 / 4),
            ("already_completed", 4, 1, 0.0, 1.0),
            *[
                (name, 4, 1, 1.0, 2 / 3)
                for name in ("not_eligible_then", "deadline", "start_state", "workload")
            ],
        ],
    )
    assert_rows_equal(
        Outputs(spark, tmp_path / "output").table(LEAKAGE_TASKS_TABLE).read(),
        [
            ("unsaved", "not_on_record"),
            ("done early", "already_completed"),
            *[("extended", name) for name in ("not_eligible_then", "deadline")],
            *[("start entered late", name) for name in ("start_state", "workload")],
        ],
    )


def test_refined_risk_inputs(spark, story):
    story.add(schemas.ACTIVITIES, id="activity")
    completed_fields = {"status": "completed", "major_activity_id": "activity"}
    story.task("a", **completed_fields, actual_end_date=day(24))
    story.save("a", 1, started=1)
    story.task("b", **completed_fields, actual_end_date=day(20), start=2)
    story.save("b", 4, started=3)
    story.task(
        "c",
        "completed",
        position="other",
        actual_end_date=day(19),
        start=2,
        major_activity_id="gone",
    )
    story.save("c", 4, started=10)
    story.task("d", **completed_fields, actual_end_date=day(31), start=3)
    story.save("d", 4, "not_started")
    story.task("e", position="other", start=4, major_activity_id="gone")
    story.task("f", position=None, start=4, major_activity_id="activity")
    assert_rows_equal(
        refined_risk_inputs(spark, story.source(), train_share=0.5),
        [
            ("a", "train", "on_time", "desk department", 1 / 2, 8.0, 1 / 3),
            ("b", "train", "late", "desk department", 1 / 2, 8.0, 1.0),
            ("c", "train", "not_started", "other department", 0.0, 7.0, 1 / 3),
            ("d", "test", "not_started", "desk department", 1 / 2, 8.0, 1 / 2),
            ("e", "test", "unrecorded", "other department", 0.0, 7.0, 1 / 3),
            ("f", "test", "unrecorded", None, 1 / 3, 7.0, 1 / 2),
        ],
    )


def test_task_is_attributed_to_position_holder_at_assignment(spark, story):
    for when, user, kind in [
        (2, "cat", "~"),
        (4, None, "~"),
        (6, None, "~"),
        (6, "ann", "~"),
        (9, "ann", "-"),
    ]:
        story.hand_over("desk", when, user, kind)
    story.saved_task("never moved")
    story.save("never moved", 3)
    story.saved_task("came back")
    story.save("came back", 2, position="other")
    story.save("came back", 3)
    story.task("moved outside the log")
    story.save("moved outside the log", 1, position="other")
    for when in (-1, 5, 6, 10):
        story.task(f"created on {when}", created_date=timestamp_for_day(when))
    story.task("nobody's", position=None, created_date=timestamp_for_day(1))
    assert_rows_equal(
        employee_at_assignment(spark, story.source()),
        [
            ("never moved", "desk", timestamp_for_day(1), "ann", "ann", "same_holder"),
            ("came back", "desk", timestamp_for_day(3), "cat", "ann", "other_holder"),
            ("moved outside the log", "desk", None, None, "ann", "unknown"),
            ("created on -1", "desk", timestamp_for_day(-1), None, "ann", "unknown"),
            ("created on 5", "desk", timestamp_for_day(5), None, "ann", "vacant"),
            ("created on 6", "desk", timestamp_for_day(6), "ann", "ann", "same_holder"),
            ("created on 10", "desk", timestamp_for_day(10), None, "ann", "unknown"),
            ("nobody's", None, None, None, None, "unassigned"),
        ],
    )


def test_completion_date_from_history_can_flip_overdue_label(spark, story):
    for key in ("edited later", "reopened", "still open in the log", "unlogged"):
        story.task(key, "completed", updated_date=timestamp_for_day(25.5))
    story.task("recorded", "completed", actual_end_date=day(19))
    story.saved_task("not completed", status="Completed")
    for key, revision_days in {
        "edited later": [10.9, 25.5],
        "reopened": [5, 22],
        "recorded": [21],
    }.items():
        for when in revision_days:
            story.save(key, when, "completed")
    story.save("reopened", 9)
    story.save("still open in the log", 1)
    assert_rows_equal(
        completion_date_recovery(spark, story.source()),
        [
            ("edited later", "fallback_used", day(25), day(10), 15, True, False, True),
            ("reopened", "fallback_used", day(25), day(22), 3, True, True, False),
            (
                "still open in the log",
                "fallback_used",
                day(25),
                None,
                None,
                True,
                None,
                None,
            ),
            ("unlogged", "fallback_used", day(25), None, None, True, None, None),
            ("recorded", "real_date", day(19), day(21), -2, False, True, True),
        ],
    )


def test_deadline_changes_are_counted_and_bucketed(spark, story):
    deadlines_by_task = {
        "unsaved": [],
        "steady": [20, None, 20],
        "and back": [20, 25, 20],
        "restless": [20, 9, 12, 9, 15],
    }
    for key, deadlines in deadlines_by_task.items():
        story.task(
            key,
            "completed",
            is_planned=True,
            actual_end_date=day(19 if key == "steady" else 21),
        )
        for when, end in reversed(list(enumerate(deadlines))):
            story.save(key, when, end=end)
    story.saved_task("once")
    story.save("once", 2, end=23)
    assert_rows_equal(
        deadline_changes(spark, story.source()),
        [
            (True, "0", 2, 1, 50.0, 0, 0),
            (True, "2", 1, 1, 100.0, 2, 0),
            (True, "3+", 1, 1, 100.0, 4, -5),
            (None, "1", 1, 1, 100.0, 1, 3),
        ],
    )


def test_latest_revisions_are_reconciled_with_current_tasks(spark, story):
    story.saved_task("agrees", status=None, end=None)
    story.task("unsaved")
    story.saved_task("undead")
    story.save("undead", 2, "on_hold", kind="-")
    story.task("edited", "completed", end=None, position="other")
    story.save("edited", 1, "completed ")
    story.save("vanished", 1)
    story.save("deleted", 1, kind="-")
    story.save(None, 1)
    assert_rows_equal(
        history_reconciliation(spark, story.source()),
        [
            ("unsaved", "no_history"),
            ("undead", "deleted_but_present"),
            ("vanished", "missing_task"),
            *[
                ("edited", f"{name}_differs")
                for name in ("status", "end_date", "position")
            ],
        ],
    )
