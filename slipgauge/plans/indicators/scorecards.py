"""Indicator report layouts, built from task counts of either the source tables or the stored dataset.

Departments and positions are grouped by name, so those that share a name are merged. Names must match exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.defaults import MIN_RANKED_TASKS, TOP_POSITIONS
from slipgauge.operators.frames import union_all
from slipgauge.plans.indicators.tallies import roll_up_counts, with_rates

_OUTCOME_COLUMNS = ("completed_tasks", "active_tasks", "overdue_tasks")


def organisation(tallies: DataFrame) -> DataFrame:
    """Return the organisation-wide summary row."""
    return with_rates(roll_up_counts(tallies)).select(
        "total_tasks",
        *_OUTCOME_COLUMNS,
        "planned_tasks",
        "unplanned_tasks",
        "completion_rate",
        "on_time_completion_rate",
        "pct_incorrect_stored_overdue",
        "avg_delay_days",
    )


def departments(tallies: DataFrame) -> DataFrame:
    """Return one row per non-null department name, highest overdue rate first."""
    rate_columns = (
        "completion_rate",
        "overdue_rate",
        "on_time_completion_rate",
        "pct_unplanned",
    )
    report = _aggregate_by_name(tallies, "department_name").select(
        "department_name",
        "total_tasks",
        *_OUTCOME_COLUMNS,
        "unplanned_tasks",
        *rate_columns,
    )
    return report.orderBy(F.desc("overdue_rate"), "department_name")


def department_delays(tallies: DataFrame) -> DataFrame:
    """Return the average delay of late tasks per department, longest first. Tasks without a department get their own row."""
    delay_stats = with_rates(
        roll_up_counts(tallies.filter("late_tasks > 0"), "department_name")
    )
    report = delay_stats.select("department_name", "late_tasks", "avg_delay_days")
    return report.orderBy(F.desc("avg_delay_days"), "department_name")


def department_ranking(
    tallies: DataFrame, min_tasks: int = MIN_RANKED_TASKS
) -> DataFrame:
    """Rank the departments with at least ``min_tasks`` tasks by ascending overdue rate."""
    eligible_departments = _aggregate_by_name(tallies, "department_name").filter(
        F.col("total_tasks") >= min_tasks
    )
    # An unpartitioned window is safe because the number of departments does not grow with task volume.
    ranking = (
        F.row_number()
        .over(Window.orderBy("overdue_rate", "department_name"))
        .alias("ranking")
    )
    return eligible_departments.select(
        "department_name", ranking, "total_tasks", "overdue_rate"
    )


def positions(tallies: DataFrame) -> DataFrame:
    """Return one row per position name, highest task count first."""
    report = _aggregate_by_name(tallies, "position_name").selectExpr(
        "position_name",
        "total_tasks AS assigned_tasks",
        *_OUTCOME_COLUMNS,
        "completion_rate",
        "overdue_rate",
        "on_time_completion_rate",
        "total_weight AS total_assigned_weight",
    )
    return report.orderBy(F.desc("assigned_tasks"), "position_name")


def busiest_positions(tallies: DataFrame, count: int = TOP_POSITIONS) -> DataFrame:
    """Return the top ``count`` rows of :func:`positions` with their rank."""
    ranking = (
        F.row_number()
        .over(Window.orderBy(F.desc("assigned_tasks"), "position_name"))
        .alias("ranking")
    )
    measures = (
        "assigned_tasks",
        "completed_tasks",
        "overdue_tasks",
        "total_assigned_weight",
    )
    top_positions = positions(tallies).limit(count)
    return top_positions.select(
        "position_name", ranking, *measures, "completion_rate", "overdue_rate"
    )


def aggregate_all_grains(tallies: DataFrame) -> DataFrame:
    """Return all measures at organisation, department and position level, identified by the ``grain`` column."""
    grain_reports = [
        with_rates(roll_up_counts(tallies)).selectExpr(
            "'organisation' AS grain", "'all' AS group_name", "*"
        ),
        *[
            _aggregate_by_name(tallies, f"{grain}_name")
            .withColumnRenamed(f"{grain}_name", "group_name")
            .withColumn("grain", F.lit(grain))
            for grain in ("department", "position")
        ],
    ]
    return union_all(grain_reports).select(
        "grain",
        "group_name",
        "total_tasks",
        *_OUTCOME_COLUMNS,
        "planned_tasks",
        "unplanned_tasks",
        "completion_rate",
        "overdue_rate",
        "pct_unplanned",
        "pct_incorrect_stored_overdue",
        "on_time_completion_rate",
        "avg_delay_days",
        "total_weight",
    )


def _aggregate_by_name(tallies: DataFrame, name_column: str) -> DataFrame:
    return with_rates(
        roll_up_counts(tallies.filter(f"{name_column} IS NOT NULL"), name_column)
    )
