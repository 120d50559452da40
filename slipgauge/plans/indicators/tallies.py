"""Count and rate definitions shared by all reporting grains.

The counts are additive, so tasks can be pre-aggregated at a fine grain, such as the position, before any join. Joins
then see one row per key regardless of task volume, and coarser grains are computed by summing the counts.
"""

from datetime import date

from pyspark.sql import DataFrame

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import percentage, rounded_ratio
from slipgauge.plans.dataset.tasks import get_distinct_tasks, with_outcome
from slipgauge.sources.tables import SourceTables

# Task columns required by the aggregations.
AGGREGATION_INPUT_COLUMNS = (
    "is_completed",
    "calculated_overdue",
    "stored_overdue",
    "is_planned",
    "delay_days",
    "task_weight",
)

_COUNT_EXPRS = {
    "total_tasks": "count(*)",
    "completed_tasks": "count_if(is_completed)",
    "active_tasks": "count_if(NOT is_completed)",
    "overdue_tasks": "count_if(calculated_overdue)",
    "planned_tasks": "count_if(is_planned)",
    "unplanned_tasks": "count_if(NOT is_planned)",
    "on_time_tasks": "count_if(is_completed AND NOT calculated_overdue)",
    "misflagged_tasks": "count_if(NOT stored_overdue <=> calculated_overdue)",
    "late_tasks": "count_if(delay_days > 0)",
    "late_days": "coalesce(sum(greatest(delay_days, 0)), 0)",
}

# Numerator and denominator of each percentage. Unlabelled tasks are included in the denominator.
_RATE_DEFINITIONS = {
    "completion_rate": ("completed_tasks", "total_tasks"),
    "overdue_rate": ("overdue_tasks", "total_tasks"),
    "pct_unplanned": ("unplanned_tasks", "total_tasks"),
    "pct_incorrect_stored_overdue": ("misflagged_tasks", "total_tasks"),
    "on_time_completion_rate": ("on_time_tasks", "completed_tasks"),
}


def aggregate_task_counts(tasks: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Count deduplicated ``tasks`` per group. ``extra_aggs`` maps additional column names to aggregate expressions."""
    return tasks.groupBy(*keys).agg(
        *aliased_exprs(**_COUNT_EXPRS, total_weight="sum(task_weight)", **extra_aggs)
    )


def roll_up_counts(counts: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Sum counts to a coarser grain, or to one row if no keys are given. ``extra_aggs`` adds named aggregate expressions."""
    sums = {name: f"coalesce(sum({name}), 0)" for name in _COUNT_EXPRS}
    return counts.groupBy(*keys).agg(
        *aliased_exprs(
            **sums,
            total_weight="cast(sum(total_weight) AS decimal(22,2))",
            **extra_aggs,
        )
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add all percentage columns, and ``avg_delay_days`` over the tasks with a recorded late completion."""
    rates = {
        name: percentage(numerator, denominator)
        for name, (numerator, denominator) in _RATE_DEFINITIONS.items()
    }
    return counts.withColumns(
        {**rates, "avg_delay_days": rounded_ratio("late_days", "late_tasks", 1)}
    )


def count_tasks_by_position(
    tables: SourceTables, as_of: date, position_attributes: DataFrame
) -> DataFrame:
    """Count the source tasks per ``position_id`` and left-join ``position_attributes`` for later roll-ups."""
    counts = aggregate_task_counts(
        get_distinct_tasks(tables, as_of, text=["position_id"]), "position_id"
    )
    return counts.join(position_attributes, "position_id", "left")


def count_dataset_tasks(dataset: DataFrame) -> DataFrame:
    """Count the tasks in a stored dataset per department name and position name."""
    return aggregate_task_counts(
        with_outcome(dataset), "department_name", "position_name"
    )
