"""Combined data quality audit, reported as a single table of counts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.frames import explode_rows, union_all
from slipgauge.operators.rules import rule_count_aggregates
from slipgauge.plans.dataset.organisation import (
    get_positions,
    get_positions_with_department,
    join_position_attributes,
    with_employee,
)
from slipgauge.plans.dataset.tasks import normalize_tasks
from slipgauge.plans.quality import rules
from slipgauge.plans.quality.fanout import compute_position_fanout
from slipgauge.plans.quality.profiles import key_profile
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import SourceTables

_UNAUDITED_COLUMNS = (
    "task_name",
    "task_weight",
    "status",
    "created_date",
    "updated_date",
)


def audit_counts(tables: SourceTables, as_of: date) -> DataFrame:
    """Return one ``value`` per ``section`` and ``measure``, including zero counts.

    The tasks table is scanned twice: in full for the key profile, and once to materialize a narrow projection that all
    other checks share. Tasks are pre-aggregated by foreign key before joining to the referenced table, so those joins
    shuffle one row per key instead of one per task.
    """
    tables = tables.packed
    projected_tasks = normalize_tasks(tables.raw(TASKS), as_of).drop(
        *_UNAUDITED_COLUMNS
    )
    tasks = materialize(projected_tasks.groupBy(*projected_tasks.columns).count())
    table_counts = key_profile(tables.spark, tables).withColumnRenamed(
        "table_name", "measure"
    )
    fanout = compute_position_fanout(tasks, tables).unpivot(
        [], None, "measure", "value"
    )
    activity_counts = rules.with_activity_found(
        _count_tasks_by_keys(tasks, "major_activity_id"),
        tables,
        spread_by="major_activity_id",
    )
    return union_all(
        [
            _count_rule_matches(
                tasks,
                invalid_dates=rules.DATE_RULES,
                **{
                    f"overdue_{date_source}": conditions
                    for date_source, conditions in rules.STORED_FLAG_RULES_BY_DATE_SOURCE.items()
                },
            ),
            _count_rule_matches(
                _summarize_assignments(tasks, tables),
                weight="tasks",
                missing_assignments=rules.TASK_ASSIGNMENT_RULES,
                department_consistency=rules.TASK_DEPARTMENT_RULES,
            ),
            _count_rule_matches(
                activity_counts,
                weight="tasks",
                parent_child_violations=rules.TASK_PARENT_RULES,
            ),
            _count_rule_matches(
                rules.with_subtask_summary(tasks, tables),
                parent_child_violations=rules.TASK_CHILD_RULES,
            ),
            _count_rule_matches(
                rules.get_subtasks_with_parent(tasks, tables),
                parent_child_violations=rules.SUBTASK_HIERARCHY_RULES,
            ),
            _count_rule_matches(
                get_positions_with_department(tables),
                missing_assignments=rules.POSITION_ASSIGNMENT_RULES,
                department_consistency=rules.POSITION_DEPARTMENT_RULES,
            ),
            _count_rule_matches(
                rules.get_users_with_position_found(tables),
                missing_assignments=rules.USER_ASSIGNMENT_RULES,
            ),
            table_counts.unpivot(
                "measure",
                ["raw_rows", "distinct_ids", "distinct_rows"],
                "section",
                "value",
            ),
            fanout.selectExpr("'duplicates' AS section", "*"),
        ]
    )


def _count_tasks_by_keys(tasks: DataFrame, *keys: str) -> DataFrame:
    return tasks.groupBy(*keys).agg(*aliased_exprs(tasks="count(*)"))


def _summarize_assignments(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Count tasks by ``position_id`` and ``department_id``, then add position attributes and ``department_found``."""
    task_counts = rules.with_department_found(
        _count_tasks_by_keys(tasks, "position_id", "department_id"),
        tables,
        spread_by="position_id",
    )
    return join_position_attributes(
        task_counts,
        with_employee(get_positions(tables), tables),
        tables,
        spread_by="department_id",
    )


def _count_rule_matches(
    rows: DataFrame, weight: str | None = None, **rules_by_section: Mapping[str, str]
) -> DataFrame:
    return rows.select(
        explode_rows(
            {"section": section, "measure": measure, "value": count_expr}
            for section, conditions in rules_by_section.items()
            for measure, count_expr in rule_count_aggregates(conditions, weight).items()
        )
    )
