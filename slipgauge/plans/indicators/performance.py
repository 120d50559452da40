"""Organisation, department, position and employee indicators, computed directly from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF, MIN_RANKED_TASKS, TOP_POSITIONS
from slipgauge.plans.dataset.organisation import (
    get_positions,
    get_positions_with_department,
    with_employee,
)
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.indicators import scorecards
from slipgauge.plans.indicators.tallies import (
    count_tasks_by_position,
    roll_up_counts,
    aggregate_task_counts,
    with_rates,
)
from slipgauge.sources.tables import Source, open_source


def org_kpis(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute organisation-wide completion and on-time rates, average delay, and the stored overdue flag's error rate."""
    return scorecards.organisation(
        aggregate_task_counts(get_distinct_tasks(open_source(spark, source), as_of))
    )


def department_kpis(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute overdue, completion, on-time and unplanned rates per department, highest overdue rate first."""
    tables = open_source(spark, source)
    return scorecards.departments(
        count_tasks_by_position(tables, as_of, get_positions_with_department(tables))
    )


def department_avg_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average delay in days of each department's late tasks, using only recorded completion dates."""
    tables = open_source(spark, source)
    late_counts = aggregate_task_counts(
        get_distinct_tasks(
            tables, where="is_completed AND delay_days > 0", text=["position_id"]
        ),
        "position_id",
    )
    return scorecards.department_delays(
        late_counts.join(get_positions_with_department(tables), "position_id", "left")
    )


def department_overdue_ranking(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    min_tasks: int = MIN_RANKED_TASKS,
) -> DataFrame:
    """Rank departments by overdue rate, excluding those with too few tasks for a reliable rate."""
    tables = open_source(spark, source)
    return scorecards.department_ranking(
        count_tasks_by_position(tables, as_of, get_positions_with_department(tables)),
        min_tasks,
    )


def position_kpis(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute task volume, weight, completion and timeliness per position name."""
    tables = open_source(spark, source)
    return scorecards.positions(
        count_tasks_by_position(tables, as_of, get_positions(tables))
    )


def top_positions(
    spark: SparkSession, source: Source, as_of: date = AS_OF, count: int = TOP_POSITIONS
) -> DataFrame:
    """Return the top ``count`` position names by task volume, with their indicators."""
    tables = open_source(spark, source)
    return scorecards.busiest_positions(
        count_tasks_by_position(tables, as_of, get_positions(tables)), count
    )


def employee_kpis(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute workload and outcomes per employee id across all positions held, for internal resource planning."""
    tables = open_source(spark, source)
    counts = count_tasks_by_position(
        tables, as_of, with_employee(get_positions(tables), tables)
    ).filter("employee_id IS NOT NULL")
    return with_rates(
        roll_up_counts(counts, "employee_id", positions="count(*)")
    ).selectExpr(
        "employee_id",
        "positions",
        "total_tasks AS assigned_tasks",
        "completed_tasks",
        "active_tasks",
        "overdue_tasks",
        "completion_rate",
        "on_time_completion_rate",
        "total_weight AS total_assigned_weight",
    )
