"""Aggregations for the exploratory charts: outcomes, planned versus unplanned work, and delay distributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import percentage
from slipgauge.operators.distributions import correlation, describe
from slipgauge.operators.frames import explode_rows
from slipgauge.plans.dataset.organisation import (
    get_positions_with_department,
    with_department_name,
)
from slipgauge.plans.dataset.tasks import HAS_RECORDED_END, get_distinct_tasks
from slipgauge.plans.indicators.tallies import (
    roll_up_counts,
    aggregate_task_counts,
    with_rates,
)
from slipgauge.sources.tables import Source, open_source

_OUTCOME_BUCKETS = {
    "Completed - On Time": "is_completed AND NOT calculated_overdue",
    "Completed - Late": "is_completed AND calculated_overdue",
    "Active - On Track": "NOT is_completed AND NOT calculated_overdue",
    "Active - Overdue": "NOT is_completed AND calculated_overdue",
}

# Matches tasks with a non-null delay, in a form that supports Parquet predicate pushdown.
_HAS_DELAY = f"{HAS_RECORDED_END} AND planned_end_date IS NOT NULL"

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def outcome_buckets(tasks: DataFrame) -> DataFrame:
    """Count labelled tasks in each of the four outcome buckets, including empty ones. Expects deduplicated ``tasks``."""
    return tasks.select(
        explode_rows(
            {
                "bucket": bucket,
                "tasks": F.expr(f"count_if({condition})"),
                "share_pct": percentage(
                    f"count_if({condition})", "count(calculated_overdue)"
                ),
            }
            for bucket, condition in _OUTCOME_BUCKETS.items()
        )
    )


def planning_comparison(tasks: DataFrame) -> DataFrame:
    """Compute overdue and completion rates for planned and unplanned tasks. Expects deduplicated ``tasks``."""
    return with_rates(
        aggregate_task_counts(tasks.filter("is_planned IS NOT NULL"), "is_planned")
    ).selectExpr(
        "if(is_planned, 'Planned', 'Unplanned') AS label",
        "total_tasks AS total",
        "overdue_tasks AS overdue",
        "completed_tasks AS completed",
        "overdue_rate",
        "completion_rate",
    )


def weight_against_delay(tasks: DataFrame) -> DataFrame:
    """Compute the correlation of weight and signed delay to three decimal places. Expects deduplicated ``tasks``."""
    return correlation(tasks, "task_weight", "delay_days").withColumn(
        "correlation", F.round("correlation", 3)
    )


def status_distribution(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the tasks that are completed on time, completed late, active on track and active overdue."""
    return outcome_buckets(get_distinct_tasks(open_source(spark, source), as_of))


def planned_vs_unplanned(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare the overdue and completion rates of planned and ad-hoc tasks."""
    return planning_comparison(get_distinct_tasks(open_source(spark, source), as_of))


def cross_department_impact(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare each department's own tasks with cross-department requests, whose delays it may not control."""
    tables = open_source(spark, source)
    counts = aggregate_task_counts(
        get_distinct_tasks(tables, as_of, text=["position_id"]),
        "position_id",
        "is_cross_department",
    )
    joined = counts.join(get_positions_with_department(tables), "position_id").filter(
        "department_name IS NOT NULL"
    )
    group_keys = ("department_name", "is_cross_department")
    measures = ("total_tasks", "overdue_tasks", "overdue_rate", "avg_delay_days")
    return with_rates(roll_up_counts(joined, *group_keys)).select(
        *group_keys, *measures
    )


def weight_delay_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate task weight with delay, to show whether monitoring only high-weight tasks would catch the delays."""
    return weight_against_delay(
        get_distinct_tasks(open_source(spark, source), where=_HAS_DELAY)
    )


def department_delay_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, standard deviation, exact median and 90th percentile of each department's delays."""
    tables = open_source(spark, source)
    finished_tasks = with_department_name(
        get_distinct_tasks(tables, where=_HAS_DELAY, text=["position_id"]), tables
    )
    quantiles = {"median_delay": 0.5, "p90_delay": 0.9}
    stats = describe(
        finished_tasks.filter("department_name IS NOT NULL"),
        "delay_days",
        quantiles,
        by=["department_name"],
    )
    return stats.select(
        "department_name",
        *aliased_exprs(tasks="count", mean_delay="mean", stddev_delay="stddev"),
        *quantiles,
    )


def approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per position, using mergeable sketches to avoid a full sort."""
    predicate = f"{_HAS_DELAY} AND position_id IS NOT NULL"
    finished_tasks = get_distinct_tasks(
        open_source(spark, source), where=predicate, text=["position_id"]
    )
    quantiles_expr = (
        f"percentile_approx(delay_days, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    estimates = finished_tasks.groupBy("position_id").agg(
        *aliased_exprs(tasks="count(*)", delays=quantiles_expr)
    )
    return estimates.select(
        "position_id",
        "tasks",
        *aliased_exprs(
            p50_delay="delays[0]", p90_delay="delays[1]", p99_delay="delays[2]"
        ),
    )
