"""Progress rolled up the work hierarchy to the strategic goals.

Counts are aggregated one level at a time, so every join is between tables with one row per join key.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF
from slipgauge.operators.frames import union_all
from slipgauge.plans.dataset.children import with_subtask_progress
from slipgauge.plans.dataset.hierarchy import LEVEL_TABLES, LEVELS, get_ksi_goal_links
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.indicators.tallies import (
    roll_up_counts,
    aggregate_task_counts,
    with_rates,
)
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import GOALS, KSI_GOALS, SUBTASKS, TASKS
from slipgauge.sources.tables import Source, open_source


def hierarchy_kpi_rollup(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute task and sub-task progress for every major activity, KPI, milestone and KSI that has tasks.

    A task with a missing ancestor counts only towards the levels below that ancestor.
    """
    tables = open_source(spark, source)
    tables.open(TASKS, SUBTASKS, *LEVEL_TABLES)
    tasks = with_subtask_progress(get_distinct_tasks(tables, as_of), tables)
    subtask_aggs = {
        "subtasks": "sum(num_subtasks)",
        "completed_subtasks": "sum(num_completed_subtasks)",
    }
    counts = aggregate_task_counts(tasks, "major_activity_id", **subtask_aggs)
    measures = (
        "total_tasks",
        "completed_tasks",
        "overdue_tasks",
        *subtask_aggs,
        "total_weight",
    )
    reports = []
    for level in LEVELS:
        nodes = counts.join(level.nodes(tables), level.key)
        if level.parent_key:
            # Materialize to avoid recomputation, since both the report and the parent level read this result.
            nodes = materialize(nodes)
            counts = roll_up_counts(
                nodes,
                level.parent_key,
                **{name: f"sum({name})" for name in subtask_aggs},
            )
        key_exprs = (f"'{level.name}' AS level", f"{level.key} AS node_id")
        reports.append(
            with_rates(nodes).selectExpr(
                *key_exprs, *measures, "completion_rate", "overdue_rate"
            )
        )
    return union_all(reports)


def goal_kpis(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute progress per strategic goal. Unlike in the dataset, a task counts towards every goal linked to its KSI."""
    tables = open_source(spark, source)
    tables.open(TASKS, *LEVEL_TABLES, KSI_GOALS, GOALS)
    counts = aggregate_task_counts(
        get_distinct_tasks(tables, as_of, text=["major_activity_id"]),
        "major_activity_id",
    )
    *lower_levels, top_level = LEVELS
    for level in lower_levels:
        counts = roll_up_counts(
            counts.join(level.nodes(tables), level.key), level.parent_key
        )
    ksi_counts = counts.join(top_level.nodes(tables), top_level.key)

    # Links are deduplicated and reference existing goals, so each window partition is bounded by the number of goals.
    links = get_ksi_goal_links(tables).withColumn(
        "goals_served", F.count("*").over(Window.partitionBy("ksi_id"))
    )
    shared_tasks_expr = "sum(total_tasks) FILTER (WHERE goals_served > 1)"
    goal_counts = roll_up_counts(
        ksi_counts.join(links, "ksi_id"), "goal_id", shared_tasks=shared_tasks_expr
    )
    goals = tables.records(GOALS, "id AS goal_id", "goal_name").join(
        with_rates(goal_counts), "goal_id", "left"
    )
    count_columns = ["total_tasks", "shared_tasks", "completed_tasks", "overdue_tasks"]
    return goals.fillna(0, count_columns).select(
        "goal_id", "goal_name", *count_columns, "completion_rate", "overdue_rate"
    )
