"""Analyses of the task revision history.

A task's revisions are ordered by ``history_date`` and then ``history_id``, so late-arriving rows sort correctly.
Revisions without a task id are ignored, and duplicate deliveries of a revision count once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import percentage
from slipgauge.operators.dedup import get_latest_per_key
from slipgauge.operators.rules import violations
from slipgauge.operators.runs import compute_value_runs
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.sources.schemas import HISTORY, TASKS
from slipgauge.sources.tables import Source, open_source

REVISION_ORDER = ("history_date", "history_id")
SAVED_STATE_EXPR = "if(is_deletion, 'deleted', status)"

_IN_TABLE_AND_HISTORY = "present AND NOT is_deletion"
_DISCREPANCY_CONDITIONS = {
    "no_history": "is_deletion IS NULL",
    "missing_task": "present IS NULL AND NOT is_deletion",
    "deleted_but_present": "present AND is_deletion",
    "status_differs": f"{_IN_TABLE_AND_HISTORY} AND NOT status <=> task_status",
    "end_date_differs": f"{_IN_TABLE_AND_HISTORY} AND NOT end_date <=> task_end_date",
    "position_differs": f"{_IN_TABLE_AND_HISTORY} AND NOT position_id <=> task_position_id",
}


def get_task_revisions(history: DataFrame) -> DataFrame:
    """Return the history rows that have a task id, with their recorded values. Supports streaming input."""
    return history.filter("history_relation_id IS NOT NULL").selectExpr(
        "history_relation_id AS task_id",
        "status",
        "end_date",
        "position_id",
        *REVISION_ORDER,
        "history_type = '-' AS is_deletion",
    )


def get_position_revisions(history: DataFrame) -> DataFrame:
    """Return the position history rows with ``saved_holder_id``, which is null for a vacant or deleted position."""
    return history.selectExpr(
        "history_relation_id AS position_id",
        *REVISION_ORDER,
        "history_type != '-' AS position_existed",
        "if(history_type != '-', user_id, NULL) AS saved_holder_id",
    )


def get_latest_revisions(history: DataFrame) -> DataFrame:
    """Return each task's latest row from :func:`get_task_revisions`, even if it is a deletion. Supports streaming input."""
    return get_latest_per_key(get_task_revisions(history), ["task_id"], REVISION_ORDER)


def task_status_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task's contiguous status periods, including ``deleted``, for point-in-time lookups."""
    revisions = get_task_revisions(open_source(spark, source).raw(HISTORY))
    states = revisions.selectExpr("*", f"{SAVED_STATE_EXPR} AS state")
    return compute_value_runs(states, "task_id", *REVISION_ORDER, "state").select(
        "task_id",
        *aliased_exprs(
            period_no="run_no",
            state="state",
            valid_from="began",
            valid_to="ended",
            changes="events",
        ),
    )


def deadline_changes(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute overdue rates of planned and ad-hoc tasks by number of deadline changes, a proxy for scope change."""
    tables = open_source(spark, source)
    revisions = get_task_revisions(tables.raw(HISTORY)).filter("end_date IS NOT NULL")
    deadline_runs = compute_value_runs(
        revisions, "task_id", *REVISION_ORDER, "end_date"
    ).groupBy("task_id")
    change_stats = deadline_runs.agg(
        *aliased_exprs(
            moves="count(*) - 1",
            shift="datediff(max_by(end_date, run_no), min_by(end_date, run_no))",
        )
    )
    tasks = (
        get_distinct_tasks(tables, as_of)
        .join(change_stats, "task_id", "left")
        .fillna(0, ["moves", "shift"])
    )
    return tasks.groupBy(
        "is_planned", *aliased_exprs(moves_band="if(moves >= 3, '3+', string(moves))")
    ).agg(
        *aliased_exprs(tasks="count(*)", overdue_tasks="count_if(calculated_overdue)"),
        percentage("count_if(calculated_overdue)", "count(*)").alias("overdue_rate"),
        *aliased_exprs(total_moves="sum(moves)", total_shift_days="sum(shift)"),
    )


def history_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each task's latest revision with the task table to find edits that bypassed the history."""
    tables = open_source(spark, source)
    compared_columns = [
        f"{name} AS task_{name}" for name in ("id", "status", "end_date", "position_id")
    ]
    tasks = tables.records(TASKS, *compared_columns, "true AS present")
    joined = tasks.join(get_latest_revisions(tables.raw(HISTORY)), "task_id", "full")
    return violations(joined, _DISCREPANCY_CONDITIONS).selectExpr(
        "task_id", "rule AS finding"
    )
