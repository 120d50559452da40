"""Data quality rule definitions and the joins that supply the columns they reference.

Violation listings, counts, flags and quality gates all share these definitions, which keeps them consistent. A
condition that evaluates to null does not match.
"""

from pyspark.sql import DataFrame

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.tasks import is_completed
from slipgauge.operators.joins import lookup_join
from slipgauge.sources.schemas import (
    ACTIVITIES,
    DEPARTMENTS,
    POSITIONS,
    SUBTASKS,
    TASKS,
    USERS,
)
from slipgauge.sources.tables import SourceTables

# Task rules that need no joins.
IMPOSSIBLE_DATE_RULES = {
    "end_before_start": "planned_end_date < planned_start_date",
    "actual_end_before_actual_start": "actual_end_date < actual_start_date",
    "actual_end_before_planned_start": "actual_end_date < planned_start_date",
}
DATE_RULES = {
    **IMPOSSIBLE_DATE_RULES,
    "actual_start_before_planned": "actual_start_date < planned_start_date",
    "completed_no_end_date": "on_fallback_date",
    "incomplete_with_end_date": "NOT is_completed AND actual_end_date IS NOT NULL",
}
_DATE_SOURCE_CONDITIONS = {
    "all": "true",
    "real_date": "NOT on_fallback_date",
    "fallback_used": "on_fallback_date",
}
_STORED_FLAG_RULES = {
    "total_tasks": "true",
    "stored_true_calc_false": "stored_overdue AND NOT calculated_overdue",
    "stored_false_calc_true": "NOT stored_overdue AND calculated_overdue",
    "agree": "stored_overdue = calculated_overdue",
    "calc_overdue_total": "calculated_overdue",
    "stored_overdue_total": "stored_overdue",
}
STORED_FLAG_RULES_BY_DATE_SOURCE = {
    date_source: {
        name: f"{source_filter} AND {condition}"
        for name, condition in _STORED_FLAG_RULES.items()
    }
    for date_source, source_filter in _DATE_SOURCE_CONDITIONS.items()
}

# Task rules that require the position holder's ``is_active`` column.
TASK_ASSIGNMENT_RULES = {
    "tasks_without_position": "position_id IS NULL",
    "tasks_assigned_to_inactive_users": "NOT is_active",
}

# Task rules that require ``with_position_department`` and ``with_department_found``.
TASK_DEPARTMENT_RULES = {
    "total_tasks": "true",
    "conflicting_dept": "department_id != position_department_id",
    "task_dept_null": "department_id IS NULL",
    "position_dept_null": "position_department_id IS NULL",
    "task_invalid_dept": "department_id IS NOT NULL AND department_found IS NULL",
}

# Task rules that require ``with_subtask_summary``, ``with_activity_found``, and both, respectively.
TASK_CHILD_RULES = {
    "completed_task_incomplete_subtasks": "is_completed AND has_active_subtask"
}
TASK_PARENT_RULES = {"task_invalid_major_activity": "activity_found IS NULL"}
TASK_HIERARCHY_RULES = TASK_CHILD_RULES | TASK_PARENT_RULES

# Sub-task rules, evaluated on the output of ``get_subtasks_with_parent``.
SUBTASK_HIERARCHY_RULES = {
    "orphaned_subtasks": "task_found IS NULL",
    "subtask_outside_parent_range": "start_date < planned_start_date OR end_date > planned_end_date",
}

# Position rules. The department rules require ``department_id`` to be resolved against the departments table.
POSITION_ASSIGNMENT_RULES = {"positions_without_users": "holder_id IS NULL"}
POSITION_DEPARTMENT_RULES = {
    "position_invalid_dept": "position_department_id IS NOT NULL AND department_id IS NULL"
}

# User rules, evaluated on the output of ``get_users_with_position_found``.
USER_ASSIGNMENT_RULES = {"users_without_valid_position": "position_found IS NULL"}


def with_department_found(
    tasks: DataFrame, tables: SourceTables, spread_by: str = "task_id"
) -> DataFrame:
    """Add ``department_found``: true if the task's own department exists, null otherwise."""
    departments = tables.records(
        DEPARTMENTS, "id AS department_id", "true AS department_found"
    )
    return lookup_join(
        tasks,
        departments,
        "department_id",
        spread_by=spread_by,
        hot=tables.hot_keys(TASKS, "department_id"),
    )


def with_activity_found(
    tasks: DataFrame, tables: SourceTables, spread_by: str = "task_id"
) -> DataFrame:
    """Add ``activity_found``: true if the task's major activity exists, null otherwise."""
    activities = tables.records(
        ACTIVITIES, "id AS major_activity_id", "true AS activity_found"
    )
    hot_keys = tables.hot_keys(TASKS, "major_activity_id")
    return lookup_join(
        tasks, activities, "major_activity_id", spread_by=spread_by, hot=hot_keys
    )


def with_subtask_summary(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``has_active_subtask`` and the earliest ``start_date`` and latest ``end_date`` of each task's sub-tasks."""
    subtasks = tables.raw(SUBTASKS).withColumn("is_completed", is_completed())
    subtask_summary = subtasks.groupBy("task_id").agg(
        *aliased_exprs(
            has_active_subtask="bool_or(NOT is_completed)",
            start_date="min(start_date)",
            end_date="max(end_date)",
        )
    )
    return tasks.join(subtask_summary, "task_id", "left")


def get_subtasks_with_parent(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Return distinct sub-tasks with a non-null ``task_id``, adding the parent's planned dates and ``task_found``.

    The added columns are null for orphaned sub-tasks.
    """
    linked_subtasks = tables.raw(SUBTASKS).filter("task_id IS NOT NULL")
    subtasks = linked_subtasks.select(
        "id", "task_id", "start_date", "end_date"
    ).distinct()
    parent_tasks = tasks.selectExpr(
        "task_id", "planned_start_date", "planned_end_date", "true AS task_found"
    )
    return lookup_join(
        subtasks,
        parent_tasks,
        "task_id",
        spread_by="id",
        hot=tables.hot_keys(SUBTASKS, "task_id"),
    )


def get_users_with_position_found(tables: SourceTables) -> DataFrame:
    """Return each user's ``id`` with ``position_found``: true if their current position exists, null otherwise."""
    join_key = "current_position_id"
    positions = tables.records(POSITIONS, f"id AS {join_key}", "true AS position_found")
    return lookup_join(
        tables.records(USERS, "id", join_key),
        positions,
        join_key,
        spread_by="id",
        hot=tables.hot_keys(USERS, join_key),
    )
