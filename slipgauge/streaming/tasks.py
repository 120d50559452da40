"""Streaming jobs over tasks and sub-tasks."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slipgauge.defaults import AS_OF
from slipgauge.operators.dedup import drop_exact_duplicates
from slipgauge.operators.joins import standing_lookup
from slipgauge.operators.rules import first_violated_rule
from slipgauge.plans.dataset.children import compute_subtask_progress
from slipgauge.plans.dataset.organisation import get_positions_with_department
from slipgauge.plans.dataset.tasks import normalize_tasks
from slipgauge.plans.indicators import scorecards
from slipgauge.plans.indicators.tallies import (
    AGGREGATION_INPUT_COLUMNS,
    aggregate_task_counts,
)
from slipgauge.plans.quality.rules import IMPOSSIBLE_DATE_RULES
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import SUBTASKS, TASKS
from slipgauge.sources.tables import FolderTables, SourceTables
from slipgauge.streaming.runner import close_on_termination, start

INTAKE = "task_intake"
DEPARTMENT_COUNTS = "department_tallies"
DEPARTMENT_INDICATORS = "live_department_kpis"
SUBTASK_PROGRESS = "subtask_progress"


def maintain_intake(
    tasks: DataFrame, outputs: Outputs, as_of: date = AS_OF, interval: str | None = None
) -> StreamingQuery:
    """Write each new task, with its raw columns and overdue label, to the ``accepted`` or ``quarantine`` partition.

    A task is labelled once, using the ``as_of`` date of the run that ingests it. Tasks with impossible dates are
    quarantined with the first rule they violate. Both partitions belong to one file sink, so each batch is committed
    to them atomically and exactly once.
    """
    labelled = normalize_tasks(
        drop_exact_duplicates(tasks, "id").withColumn("raw", F.struct("*")),
        as_of,
        keep=["raw"],
    )
    validated = labelled.select(
        "raw.*",
        "calculated_overdue",
        first_violated_rule(IMPOSSIBLE_DATE_RULES).alias("reason"),
    )
    routed = validated.withColumn(
        "destination", F.expr("if(reason IS NULL, 'accepted', 'quarantine')")
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", outputs.path(INTAKE))
    )
    return start(writer, outputs, INTAKE, interval)


def read_intake(outputs: Outputs) -> DataFrame:
    """Read the committed tasks from the intake sink. Filtering on ``destination`` prunes partitions."""
    schema = f"{TASKS.columns}, calculated_overdue boolean, reason string, destination string"
    return outputs.spark.read.schema(schema).parquet(outputs.path(INTAKE))


def maintain_department_indicators(
    tasks: DataFrame,
    tables: SourceTables,
    outputs: Outputs,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish the department indicators after every micro-batch, and at startup if ``as_of`` has changed.

    Positions are read once, at startup. Streaming state counts each department's active tasks by deadline, and overdue
    status is evaluated only when publishing. State size is therefore bounded by the number of distinct deadlines per
    department, and a run can resume with any ``as_of``.
    """
    counts_table = outputs.rolling_table(DEPARTMENT_COUNTS)
    indicators_table = outputs.rolling_table(DEPARTMENT_INDICATORS)
    overdue_count = F.expr(
        f"if(open_until IS NULL, overdue_tasks, total_tasks * int(open_until < DATE '{as_of}'))"
    )

    def publish_indicators(counts_df: DataFrame) -> None:
        report = scorecards.departments(
            counts_df.withColumn("overdue_tasks", overdue_count)
        )
        indicators_table.replace(report, notes={"as_of": as_of.isoformat()})

    if counts_table.latest() and indicators_table.note("as_of") != as_of.isoformat():
        publish_indicators(counts_table.read())

    labelled = normalize_tasks(tasks).withColumns(
        {
            "calculated_overdue": F.expr("if(is_completed, calculated_overdue, NULL)"),
            "open_until": F.expr("if(NOT is_completed, planned_end_date, NULL)"),
        }
    )
    outcomes = drop_exact_duplicates(
        labelled.select(
            "task_id", "position_id", "open_until", *AGGREGATION_INPUT_COLUMNS
        ),
        "task_id",
    )
    lookup_df = get_positions_with_department(tables).select(
        "position_id", "department_name"
    )
    hot_keys = tables.hot_keys(TASKS, "position_id")
    group_cols = ["department_name", "open_until"]
    with ExitStack() as resources:
        join_department = resources.enter_context(
            standing_lookup(lookup_df, "position_id", spread_by="task_id", hot=hot_keys)
        )
        counts_writer = aggregate_task_counts(
            join_department(outcomes), *group_cols
        ).writeStream.outputMode("update")
        writer = counts_writer.foreachBatch(
            lambda batch_df, _: publish_indicators(
                counts_table.upsert(batch_df, group_cols)
            )
        )
        return close_on_termination(
            resources, start(writer, outputs, DEPARTMENT_INDICATORS, interval)
        )


def maintain_subtask_progress(
    subtasks: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Upsert the progress of each task that has new sub-tasks in a micro-batch."""
    table = outputs.rolling_table(SUBTASK_PROGRESS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["task_id"])

    writer = (
        compute_subtask_progress(subtasks)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, outputs, SUBTASK_PROGRESS, interval)


def stream_task_intake(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Ingest, deduplicate and label new tasks, and quarantine those with impossible dates."""
    outputs = Outputs(spark, output)
    maintain_intake(
        FolderTables(spark, source).stream(TASKS), outputs, as_of
    ).awaitTermination()
    return read_intake(outputs).selectExpr(
        "id AS task_id", "destination", "reason", "calculated_overdue"
    )


def stream_department_kpis(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update each department's completion and overdue rates from new tasks."""
    tables = FolderTables(spark, source)
    outputs = Outputs(spark, output)
    maintain_department_indicators(
        tables.stream(TASKS), tables, outputs, as_of
    ).awaitTermination()
    count_cols = ("total_tasks", "completed_tasks", "overdue_tasks")
    indicators = outputs.table(DEPARTMENT_INDICATORS).read()
    return indicators.select(
        "department_name", *count_cols, "completion_rate", "overdue_rate"
    )


def stream_subtask_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each task's sub-task progress, counting duplicate sub-tasks only once."""
    outputs = Outputs(spark, output)
    maintain_subtask_progress(
        FolderTables(spark, source).stream(SUBTASKS), outputs
    ).awaitTermination()
    return outputs.table(SUBTASK_PROGRESS).read()
