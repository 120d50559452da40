"""Sub-task and revision counts per task. Both are aggregated before being joined to the tasks."""

from pyspark.sql import DataFrame, SparkSession

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import rounded_ratio
from slipgauge.functions.tasks import is_completed
from slipgauge.operators.dedup import deduplicate_with_count, drop_exact_duplicates
from slipgauge.sources.schemas import HISTORY, SUBTASKS, TASKS, Table
from slipgauge.sources.tables import Source, SourceTables, open_source


def compute_subtask_progress(raw_subtasks: DataFrame) -> DataFrame:
    """Compute distinct and completed sub-task counts and their ratio per ``task_id``. Supports streaming input."""
    linked_subtasks = raw_subtasks.filter("task_id IS NOT NULL")
    subtasks = drop_exact_duplicates(
        linked_subtasks.select("id", "task_id", is_completed().alias("is_completed")),
        "id",
    )
    counts = subtasks.groupBy("task_id").agg(
        *aliased_exprs(
            num_subtasks="count(*)", num_completed_subtasks="count_if(is_completed)"
        )
    )
    return counts.withColumn(
        "subtask_completion_pct",
        rounded_ratio("num_completed_subtasks", "num_subtasks", 3),
    )


def with_subtask_progress(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the :func:`compute_subtask_progress` columns. Tasks without sub-tasks get zero counts and a null ratio."""
    joined = tasks.join(
        compute_subtask_progress(tables.raw(SUBTASKS)), "task_id", "left"
    )
    return joined.fillna(0, ["num_subtasks", "num_completed_subtasks"])


def with_revision_count(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``num_revisions``, the number of history rows for the task, including duplicates."""
    revisions = tables.raw(HISTORY).selectExpr("history_relation_id AS task_id")
    counts = revisions.groupBy("task_id").agg(*aliased_exprs(num_revisions="count(*)"))
    return tasks.join(counts, "task_id", "left").fillna(0, ["num_revisions"])


def subtask_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sub-task progress of each task."""
    tables = open_source(spark, source)
    return with_subtask_progress(tables.records(TASKS, "id AS task_id"), tables)


def revision_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revision count of each task."""
    tables = open_source(spark, source)
    return with_revision_count(tables.records(TASKS, "id AS task_id"), tables)


def dedup_by_key(
    spark: SparkSession, source: Source, table: Table = SUBTASKS
) -> DataFrame:
    """Deduplicate a table that was loaded more than once, keeping one full row per key and its number of ``copies``."""
    return deduplicate_with_count(open_source(spark, source).raw(table), table.key)
