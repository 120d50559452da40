"""Task normalisation, deduplication and outcome labels calculated independently of the application's flag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF
from slipgauge.functions.tasks import (
    delay_days,
    is_completed,
    is_overdue,
    uses_fallback_date,
)
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

HAS_RECORDED_END = "is_completed AND actual_end_date IS NOT NULL"
DATE_SOURCE_EXPR = "if(on_fallback_date, 'fallback_used', 'real_date')"


def normalize_tasks(
    raw_tasks: DataFrame, as_of: date = AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and label raw batch or streaming task rows without deduplicating. ``keep`` lists pass-through columns."""
    renamed = raw_tasks.selectExpr(
        "id AS task_id",
        "task_name",
        "major_activity_id",
        "position_id",
        "department_id",
        "start_date AS planned_start_date",
        "end_date AS planned_end_date",
        "actual_start_date",
        "actual_end_date",
        "status",
        "is_overdue AS stored_overdue",
        "weight AS task_weight",
        "is_planned",
        "derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department",
        "created_date",
        "updated_date",
        *keep,
    )
    return with_outcome(renamed.withColumn("calculated_overdue", is_overdue(as_of)))


def with_outcome(tasks: DataFrame) -> DataFrame:
    """Add ``is_completed``, ``delay_days`` and ``on_fallback_date``, which are not stored in the dataset."""
    return tasks.withColumns(
        {
            "is_completed": is_completed(),
            "delay_days": delay_days(),
            "on_fallback_date": uses_fallback_date(),
        }
    )


def get_distinct_tasks(
    tables: SourceTables,
    as_of: date = AS_OF,
    *,
    where: str = "true",
    text: Sequence[str] = (),
) -> DataFrame:
    """Return one labelled row per task.

    Duplicate rows are exact copies, which allows two optimisations. ``where`` is applied before deduplication, so it
    is pushed down to the scan. ``text`` lists the string columns needed downstream, which are added to the grouping
    key so that Spark can use hash instead of sort aggregation; omit it when the next step joins on ``task_id`` and
    can reuse the partitioning.
    """
    filtered = normalize_tasks(tables.plain.raw(TASKS), as_of).filter(where)
    tasks = tables.joinable(filtered, "task_id", "major_activity_id", "position_id")
    return tables.without_repeats(TASKS, tasks, ["task_id", *text])


def overdue_label(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each task's calculated overdue label, its date source and the flag stored by the application."""
    tasks = get_distinct_tasks(open_source(spark, source), as_of)
    return tasks.selectExpr(
        "task_id",
        "calculated_overdue",
        f"{DATE_SOURCE_EXPR} AS date_source",
        "stored_overdue",
    )


def delays(tasks: DataFrame) -> DataFrame:
    """Return the weight and signed delay of each completed task that has an actual end date."""
    completed = tasks.filter(HAS_RECORDED_END)
    return completed.selectExpr(
        "task_id", "task_weight", "delay_days", "delay_days > 0 AS is_late"
    )


def completion_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of days early or late for each task with a recorded completion date."""
    return delays(
        get_distinct_tasks(open_source(spark, source), where=HAS_RECORDED_END)
    )
