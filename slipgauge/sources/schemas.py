"""Schemas of the work-tracking database and of the intermediate tables shared between jobs.

The work hierarchy is goal > KSI (strategic initiative) > milestone > KPI > major activity > task > sub-task, and the
organisation hierarchy is department > position > user. Keys are not enforced: rows may be duplicated, and foreign keys
may be null or orphaned. Rows with the same key are exact duplicates, except that a KSI can have several versions.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slipgauge.errors import SchemaError


@dataclass(frozen=True)
class Table:
    """A table's declared columns, as Spark DDL, and its primary key."""

    name: str
    columns: str
    key: tuple[str, ...] = ("id",)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has every declared column and type, and return it. Extra columns are allowed."""
        self.check_types(dict(df.dtypes), self.name)
        return df

    def check_types(self, actual_types: Mapping[str, str], location: str) -> None:
        """Raise :class:`SchemaError` for ``location`` if a declared column is missing or has the wrong type."""
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{location}: " + "; ".join(mismatches))


TASKS = Table(
    "tasks_task",
    """id string, task_name string, description string, major_activity_id string, position_id string,
    department_id string, start_date date, end_date date, actual_start_date date, actual_end_date date, status string,
    is_overdue boolean, weight decimal(12,2), is_planned boolean, derived_from_cross_department_assignment_id string,
    evaluated_by_id string, created_date timestamp, updated_date timestamp""",
)
HISTORY = Table(
    "tasks_task_history",
    """history_id bigint, history_relation_id string, history_date timestamp, history_type string,
    history_change_reason string, status string, end_date date, position_id string""",
    key=("history_id",),
)
SUBTASKS = Table(
    "tasks_sub_task",
    """id string, sub_task_name string, task_id string, status string, start_date date, end_date date,
    actual_start_date date, actual_end_date date, created_date timestamp""",
)
ACTIVITIES = Table(
    "tasks_major_activity",
    "id string, major_activity_name string, kpi_id string, department_id string, created_date timestamp",
)
KPIS = Table(
    "tasks_kpi",
    """id string, kpi_name string, milestone_id string, goal_id string, weight decimal(12,2),
    goal_weight decimal(12,2), created_date timestamp""",
)
MILESTONES = Table(
    "tasks_milestone",
    "id string, milestone_name string, ksi_id string, created_date timestamp",
)
KSIS = Table(
    "tasks_ksi",
    "id string, ksi_name string, department_id string, created_date timestamp, updated_date timestamp",
)
KSI_GOALS = Table(
    "tasks_ksi_goals", "ksi_id string, goal_id string", key=("ksi_id", "goal_id")
)
GOALS = Table("tasks_goal", "id string, goal_name string, created_date timestamp")
DEPARTMENTS = Table(
    "basedata_department", "id string, department_name string, created_date timestamp"
)
POSITIONS = Table(
    "basedata_position",
    "id string, position_name string, department_id string, user_id string, created_date timestamp",
)
USERS = Table(
    "users_user",
    """id string, username string, is_active boolean, current_position_id string, phone_number string,
    date_joined timestamp""",
)
SAVED_STARTS = Table(
    "tasks_task_history_start",
    "history_id bigint, actual_start_date date",
    key=("history_id",),
)
POSITION_HISTORY = Table(
    "basedata_position_history",
    "history_id bigint, history_relation_id string, history_date timestamp, history_type string, user_id string",
    key=("history_id",),
)

CURRENT_STATE_TABLES = (
    TASKS,
    SUBTASKS,
    ACTIVITIES,
    KPIS,
    MILESTONES,
    KSIS,
    GOALS,
    DEPARTMENTS,
    POSITIONS,
    USERS,
)
SOURCE_TABLES = (HISTORY, *CURRENT_STATE_TABLES, KSI_GOALS)
# These tables are optional: only the point-in-time analyses need them.
EXTRA_TABLES = (SAVED_STARTS, POSITION_HISTORY)


class ForeignKey(NamedTuple):
    """A column of ``child`` that should reference an id of ``parent``."""

    child: Table
    column: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(TASKS, "major_activity_id", ACTIVITIES),
    ForeignKey(TASKS, "position_id", POSITIONS),
    ForeignKey(TASKS, "department_id", DEPARTMENTS),
    ForeignKey(SUBTASKS, "task_id", TASKS),
    ForeignKey(HISTORY, "history_relation_id", TASKS),
    ForeignKey(ACTIVITIES, "kpi_id", KPIS),
    ForeignKey(KPIS, "milestone_id", MILESTONES),
    ForeignKey(MILESTONES, "ksi_id", KSIS),
    ForeignKey(KSI_GOALS, "ksi_id", KSIS),
    ForeignKey(KSI_GOALS, "goal_id", GOALS),
    ForeignKey(POSITIONS, "department_id", DEPARTMENTS),
    ForeignKey(POSITIONS, "user_id", USERS),
    ForeignKey(USERS, "current_position_id", POSITIONS),
)

DATASET = Table(
    "analytical_dataset",
    """task_id string, task_name string, major_activity_id string, kpi_id string, milestone_id string, ksi_id string,
    goal_id string, department_id string, department_name string, position_id string, position_name string,
    employee_id string, planned_start_date date, planned_end_date date, actual_start_date date, actual_end_date date,
    status string, stored_overdue boolean, calculated_overdue boolean, task_weight decimal(12,2), is_planned boolean,
    num_subtasks bigint, num_completed_subtasks bigint, subtask_completion_pct double, num_revisions bigint,
    is_cross_department boolean, created_date timestamp, updated_date timestamp""",
    key=("task_id",),
)
FEATURES = Table(
    "feature_table",
    """task_id string, planned_start_date date, planned_end_date date, prediction_date date, actual_start_date date,
    actual_end_date date, status string, stored_overdue boolean, task_weight decimal(12,2), is_planned boolean,
    is_cross_department boolean, position_id string, department_id string, planned_duration_days int,
    created_date timestamp, days_remaining_at_pred int, num_revisions_before_pred bigint, started_late boolean,
    started_late_cat string, employee_active_workload bigint, calculated_overdue boolean""",
    key=("task_id",),
)
