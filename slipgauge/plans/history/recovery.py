"""Recovery of values from the history tables that were overwritten or never stored in the current tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.functions.dates import to_utc_date
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.tasks import completion_date
from slipgauge.operators.asof import asof_join
from slipgauge.operators.runs import compute_value_runs
from slipgauge.plans.dataset.organisation import get_positions, join_position_attributes
from slipgauge.plans.dataset.tasks import DATE_SOURCE_EXPR, get_distinct_tasks
from slipgauge.plans.history.changes import (
    REVISION_ORDER,
    get_position_revisions,
    get_task_revisions,
    task_status_periods,
)
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import HISTORY, POSITION_HISTORY, TASKS
from slipgauge.sources.tables import Source, open_source

_ASSIGNED_AT_EXPR = """CASE
    WHEN position_id = last_position_id THEN began
    WHEN position_id IS NOT NULL AND began IS NULL THEN created_date
END"""
_ATTRIBUTION_EXPR = """CASE
    WHEN position_id IS NULL THEN 'unassigned'
    WHEN position_existed IS NOT TRUE THEN 'unknown'
    WHEN saved_holder_id IS NULL THEN 'vacant'
    WHEN saved_holder_id = holder_id THEN 'same_holder'
    ELSE 'other_holder'
END"""


def employee_at_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the holder of each task's position at assignment time with the current holder, whom the reports credit.

    The assignment time is the start of the task's latest run of consecutive revisions in its current position, or its
    creation time if it has no history. If the latest revision has a different position, the assignment time and
    therefore the ``attribution`` are unknown.
    """
    tables = open_source(spark, source)
    runs = compute_value_runs(
        get_task_revisions(tables.raw(HISTORY)),
        "task_id",
        *REVISION_ORDER,
        "position_id",
    )
    latest_runs = runs.filter("ended IS NULL").selectExpr(
        "task_id", "position_id AS last_position_id", "began"
    )
    tasks = tables.records(TASKS, "id AS task_id", "position_id", "created_date").join(
        latest_runs, "task_id", "left"
    )
    assignments = tasks.select(
        "task_id", "position_id", *aliased_exprs(assigned_at=_ASSIGNED_AT_EXPR)
    )
    enriched = materialize(
        join_position_attributes(
            assignments,
            get_positions(tables).select("position_id", "holder_id"),
            tables,
        )
    )
    revisions = get_position_revisions(tables.raw(POSITION_HISTORY))
    return asof_join(
        enriched,
        revisions,
        "position_id",
        F.col("assigned_at"),
        REVISION_ORDER,
        spread_by="task_id",
    ).select(
        "task_id",
        "position_id",
        "assigned_at",
        *aliased_exprs(
            assigned_employee_id="saved_holder_id",
            current_employee_id="holder_id",
            attribution=_ATTRIBUTION_EXPR,
        ),
    )


def completion_date_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each completed task's completion date in the history with the date used to derive its label.

    Without a recorded end date, the label falls back to the last update date, which changes with any later edit.
    ``label_flips`` flags tasks whose label would differ under the logged date. A reopened task uses its latest
    completion, and the logged date is null if the task's history does not end in a completion.
    """
    tables = open_source(spark, source)
    completions = task_status_periods(spark, tables).filter(
        "valid_to IS NULL AND state = 'completed'"
    )
    logged_end_dates = completions.select(
        "task_id", to_utc_date("valid_from").alias("logged_end_date")
    )
    tasks = get_distinct_tasks(tables, where="is_completed").withColumn(
        "label_end_date", completion_date()
    )
    logged_overdue = "logged_end_date > planned_end_date"
    return tasks.join(logged_end_dates, "task_id", "left").select(
        "task_id",
        *aliased_exprs(date_source=DATE_SOURCE_EXPR),
        "label_end_date",
        "logged_end_date",
        *aliased_exprs(gap_days="datediff(label_end_date, logged_end_date)"),
        "calculated_overdue",
        *aliased_exprs(
            logged_overdue=logged_overdue,
            label_flips=f"({logged_overdue}) != calculated_overdue",
        ),
    )
