"""Consistency checks for the stored overdue flag, task weights, and task and position departments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import percentage
from slipgauge.operators.frames import explode_rows
from slipgauge.operators.rules import rule_count_aggregates
from slipgauge.plans.dataset.organisation import (
    get_positions_with_department,
    with_department_name,
    with_position_department,
)
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.quality import rules
from slipgauge.sources.tables import Source, SourceTables, open_source

_GAP_CAUSES = {
    "missing_department": "true",
    "also_missing_position": "position_found IS NULL",
    "position_without_department": "position_found AND position_department_id IS NULL",
    "position_department_dangling": "position_department_id IS NOT NULL",
}


def overdue_consistency(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare the stored overdue flag with the calculated label, overall and by the label's date source.

    The breakdown shows whether mismatches are caused only by the fallback date. Nulls count as neither a match nor a
    mismatch.
    """
    rules_by_source = rules.STORED_FLAG_RULES_BY_DATE_SOURCE.items()
    report = explode_rows(
        {"date_source": name, **rule_count_aggregates(conditions)}
        for name, conditions in rules_by_source
    )
    return get_distinct_tasks(open_source(spark, source), as_of).select(report)


def department_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Count conflicts between task and position departments, and null or dangling department references."""
    tables = open_source(spark, source)
    tasks = get_distinct_tasks(tables, text=["position_id", "department_id"])
    tasks = with_position_department(rules.with_department_found(tasks, tables), tables)
    position_counts = {
        name: get_positions_with_department(tables).agg(count_expr).scalar()
        for name, count_expr in rule_count_aggregates(
            rules.POSITION_DEPARTMENT_RULES
        ).items()
    }
    return tasks.select(
        explode_rows([rule_count_aggregates(rules.TASK_DEPARTMENT_RULES)])
    ).withColumns(position_counts)


def department_gaps(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Count the deduplicated ``tasks`` whose position does not resolve to a department, by which lookup fails."""
    positions = get_positions_with_department(tables).selectExpr(
        "*", "true AS position_found"
    )
    counts_by_position = (
        tasks.groupBy("position_id").count().join(positions, "position_id", "left")
    )
    count_exprs = {
        cause: f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
        for cause, condition in _GAP_CAUSES.items()
    }
    return counts_by_position.filter("department_id IS NULL").agg(
        *aliased_exprs(**count_exprs)
    )


def missing_department_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Count tasks without a department by cause: missing position, or a null or dangling position department."""
    tables = open_source(spark, source)
    return department_gaps(get_distinct_tasks(tables, text=["position_id"]), tables)


def department_data_quality(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return issue counts and overdue rates per department: stored, calculated, and excluding fallback dates."""
    tables = open_source(spark, source)
    tasks = with_department_name(
        get_distinct_tasks(tables, as_of, text=["position_id"]), tables
    )
    non_fallback_overdue_count = "count_if(calculated_overdue AND NOT on_fallback_date)"
    return tasks.groupBy("department_name").agg(
        *aliased_exprs(
            total_tasks="count(*)",
            fallback_tasks="count_if(on_fallback_date)",
            no_actual_start="count_if(actual_start_date IS NULL)",
            stored_flag_wrong="count_if(stored_overdue != calculated_overdue)",
        ),
        percentage("count_if(stored_overdue)", "count(*)").alias("stored_overdue_rate"),
        percentage("count_if(calculated_overdue)", "count(*)").alias("overdue_rate"),
        percentage(non_fallback_overdue_count, "count_if(NOT on_fallback_date)").alias(
            "overdue_rate_real_dates"
        ),
    )


def zero_weight_check(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare zero-weight tasks with other tasks to check whether zero means trivial work or is just a form default.

    Trivial tasks should be shorter and less often overdue. If the groups look alike, zero most likely means unset.
    """
    weight_kind = "CASE WHEN task_weight IS NULL THEN 'missing' WHEN task_weight = 0 THEN 'zero' ELSE 'set' END"
    grouped_tasks = get_distinct_tasks(open_source(spark, source), as_of).groupBy(
        *aliased_exprs(weight_kind=weight_kind)
    )
    return grouped_tasks.agg(
        *aliased_exprs(
            tasks="count(*)",
            mean_planned_days="avg(datediff(planned_end_date, planned_start_date))",
        ),
        percentage("count_if(calculated_overdue)", "count(*)").alias("overdue_rate"),
        percentage("count_if(actual_start_date IS NULL)", "count(*)").alias(
            "pct_no_actual_start"
        ),
    )
