"""Record-level audits that identify the records violating each data quality rule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.frames import union_all
from slipgauge.operators.rules import violations
from slipgauge.plans.dataset.organisation import (
    get_positions,
    join_position_attributes,
    with_employee,
    with_position_department,
)
from slipgauge.plans.dataset.tasks import get_distinct_tasks, normalize_tasks
from slipgauge.plans.quality import rules
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import Source, open_source

_QUALITY_FLAGS = {
    "no_position": rules.TASK_ASSIGNMENT_RULES["tasks_without_position"],
    "department_conflict": rules.TASK_DEPARTMENT_RULES["conflicting_dept"],
    "impossible_dates": " OR ".join(rules.IMPOSSIBLE_DATE_RULES.values()),
    "fallback_end_date": rules.DATE_RULES["completed_no_end_date"],
    "stored_flag_wrong": "stored_overdue != calculated_overdue",
    "has_incomplete_subtasks_at_completion": rules.TASK_HIERARCHY_RULES[
        "completed_task_incomplete_subtasks"
    ],
    "subtask_outside_range": rules.SUBTASK_HIERARCHY_RULES[
        "subtask_outside_parent_range"
    ],
}


def invalid_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks whose dates are invalid or inconsistent with their status, with one row per violated rule."""
    date_violations = violations(
        normalize_tasks(open_source(spark, source).raw(TASKS)), rules.DATE_RULES
    )
    planned_dates = aliased_exprs(
        start_date="planned_start_date", end_date="planned_end_date"
    )
    return date_violations.select(
        "rule",
        "task_id",
        "status",
        *planned_dates,
        "actual_start_date",
        "actual_end_date",
    ).distinct()


def missing_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks with no position or an inactive assignee, vacant positions, and users without a valid position."""
    tables = open_source(spark, source)
    inactive_holders = (
        with_employee(get_positions(tables), tables)
        .filter("NOT is_active")
        .select("position_id", "is_active")
    )
    tasks = join_position_attributes(
        get_distinct_tasks(tables, text=["position_id"]), inactive_holders, tables
    )
    audits = [
        (tasks, rules.TASK_ASSIGNMENT_RULES, "task_id"),
        (get_positions(tables), rules.POSITION_ASSIGNMENT_RULES, "position_id"),
        (
            rules.get_users_with_position_found(tables),
            rules.USER_ASSIGNMENT_RULES,
            "id",
        ),
    ]
    return union_all(
        violations(df, rule_set).selectExpr("rule", f"{key} AS record_id")
        for df, rule_set, key in audits
    )


def parent_child_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks and sub-tasks that are orphaned or inconsistent with their parent or children."""
    tables = open_source(spark, source)
    tasks = rules.with_activity_found(
        rules.with_subtask_summary(get_distinct_tasks(tables), tables), tables
    )
    subtasks = rules.get_subtasks_with_parent(get_distinct_tasks(tables), tables)
    audits = [
        (tasks, rules.TASK_HIERARCHY_RULES, "task_id"),
        (subtasks, rules.SUBTASK_HIERARCHY_RULES, "id"),
    ]
    return union_all(
        violations(df, rule_set).selectExpr("rule", f"{key} AS record_id", "task_id")
        for df, rule_set, key in audits
    )


def task_quality_flags(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return every task with a boolean flag per known quality issue, so that consumers can apply their own filters."""
    tables = open_source(spark, source)
    tasks = with_position_department(
        rules.with_subtask_summary(get_distinct_tasks(tables, as_of), tables), tables
    )
    flagged = tasks.select(
        "task_id",
        *aliased_exprs(
            **{flag: f"({rule}) IS TRUE" for flag, rule in _QUALITY_FLAGS.items()}
        ),
    )
    return flagged.select(
        "*",
        *aliased_exprs(
            issue_count=" + ".join(f"int({flag})" for flag in _QUALITY_FLAGS)
        ),
    )
