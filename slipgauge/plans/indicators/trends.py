"""Time series of overdue rates and backlog per department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import percentage
from slipgauge.functions.tasks import evaluation_date
from slipgauge.operators.timeline import compute_interval_deltas, count_open_per_day
from slipgauge.plans.dataset.organisation import with_department_name
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.sources.tables import Source, open_source

_ROLLING_WINDOW_MONTHS = 3


def department_monthly_trend(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute each department's overdue rate per due month and over a rolling three-month window."""
    tables = open_source(spark, source)
    tasks = get_distinct_tasks(
        tables, as_of, where="planned_end_date IS NOT NULL", text=["position_id"]
    )
    department_tasks = with_department_name(tasks, tables).filter(
        "department_name IS NOT NULL"
    )
    monthly_counts = department_tasks.groupBy(
        "department_name", F.trunc("planned_end_date", "month").alias("due_month")
    ).agg(
        *aliased_exprs(
            due_tasks="count(*)", overdue_tasks="count_if(calculated_overdue)"
        )
    )
    month_index = F.expr("12 * year(due_month) + month(due_month)")
    rolling_window = (
        Window.partitionBy("department_name")
        .orderBy(month_index)
        .rangeBetween(1 - _ROLLING_WINDOW_MONTHS, 0)
    )
    rolling_counts = monthly_counts.withColumns(
        {
            "recent_due": F.sum("due_tasks").over(rolling_window),
            "recent_overdue": F.sum("overdue_tasks").over(rolling_window),
        }
    )
    return rolling_counts.select(
        *monthly_counts.columns,
        percentage("overdue_tasks", "due_tasks").alias("overdue_rate"),
        percentage("recent_overdue", "recent_due").alias("overdue_rate_3m"),
    )


def daily_overdue_backlog(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count each department's overdue, unfinished tasks for every day up to ``as_of``.

    A task is in the backlog from the day after its deadline through the day it finished. Each interval is encoded as
    two deltas rather than exploded to one row per day, so the cost per task does not depend on how late it is.
    """
    tables = open_source(spark, source)
    overdue_tasks = get_distinct_tasks(
        tables, as_of, where="calculated_overdue", text=["position_id", "status"]
    )
    intervals = with_department_name(overdue_tasks, tables).select(
        "department_name",
        F.date_add("planned_end_date", 1).alias("first_day"),
        F.least(evaluation_date(as_of), F.lit(as_of)).alias("last_day"),
    )
    deltas = compute_interval_deltas(
        intervals.filter("department_name IS NOT NULL"),
        "department_name",
        "first_day",
        "last_day",
    )
    return count_open_per_day(deltas, "department_name").select(
        "department_name",
        *aliased_exprs(
            backlog_date="day", backlog_tasks="open", newly_overdue="opened"
        ),
    )
