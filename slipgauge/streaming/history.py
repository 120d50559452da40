"""Streaming jobs over the task revision history."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slipgauge.defaults import HORIZON_DAYS
from slipgauge.functions.dates import utc_start_of_day, to_utc_date
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.dedup import drop_exact_duplicates
from slipgauge.operators.joins import standing_lookup
from slipgauge.plans.features.checkpoint import get_eligible_tasks
from slipgauge.plans.history.changes import get_latest_revisions, get_task_revisions
from slipgauge.sources.published import Outputs
from slipgauge.sources.schemas import HISTORY
from slipgauge.sources.tables import FolderTables, SourceTables
from slipgauge.streaming.runner import close_on_termination, start

REVISION_COUNTS = "revision_counts"
CURRENT_TASKS = "current_tasks"
CHANGE_ACTIVITY = "daily_change_activity"

# Maps each change type to its ``history_type`` code.
_CHANGE_TYPES = {"created": "+", "changed": "~", "deleted": "-"}
_DAILY_TOTAL_COLUMNS = ("changes", *_CHANGE_TYPES, "tasks_touched")


def maintain_revision_counts(
    history: DataFrame,
    tables: SourceTables,
    outputs: Outputs,
    horizon_days: int = HORIZON_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Count revisions per task in streaming state, and upsert the counts that change in each micro-batch.

    Tasks are read once, at startup, so each revision is compared with the prediction date its task had at that time.
    """
    table = outputs.rolling_table(REVISION_COUNTS)
    prediction_dates = get_eligible_tasks(tables, horizon_days=horizon_days).select(
        "task_id", "prediction_date"
    )
    # Duplicate revisions are all counted, so also salt by input partition to spread heavily duplicated rows.
    hot_keys = tables.hot_keys(HISTORY, "history_relation_id")
    salt_expr = "history_id, spark_partition_id()"
    is_before_prediction = F.col("history_date") <= utc_start_of_day("prediction_date")
    with ExitStack() as resources:
        join_dates = resources.enter_context(
            standing_lookup(
                prediction_dates, "task_id", spread_by=salt_expr, hot=hot_keys
            )
        )
        per_task = join_dates(get_task_revisions(history)).groupBy("task_id")
        counts = per_task.agg(
            F.count("*").alias("num_revisions"),
            F.sum(is_before_prediction.cast("int")).alias("num_revisions_before_pred"),
            F.max("history_date").alias("last_change"),
        )
        writer = counts.writeStream.foreachBatch(
            lambda batch_df, _: table.upsert(batch_df, ["task_id"])
        )
        return close_on_termination(
            resources,
            start(writer.outputMode("update"), outputs, REVISION_COUNTS, interval),
        )


def maintain_current_tasks(
    history: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Merge inserts, updates and deletes into a table of each task's latest values.

    Deletes stay in streaming state as tombstones, so an older, late-arriving revision cannot restore a deleted task.
    """
    table = outputs.rolling_table(CURRENT_TASKS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["task_id"], delete_flag="is_deletion")

    writer = (
        get_latest_revisions(history)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, outputs, CURRENT_TASKS, interval)


def maintain_change_activity(
    history: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Upsert the summary of each day affected by a micro-batch, using only the counts that changed."""
    table = outputs.rolling_table(CHANGE_ACTIVITY)
    totals = {
        name: f"coalesce(max({name}) FILTER (WHERE task_id IS NULL), 0)"
        for name in _DAILY_TOTAL_COLUMNS
    }
    max_task_changes = "max(if(task_id IS NULL, 0, changes))"

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        daily = batch_df.groupBy("change_date").agg(
            *aliased_exprs(**totals, busiest_task_changes=max_task_changes)
        )
        if table.latest():
            # Counts only increase, so a day's per-task maximum is the greater of the stored and the batch maximum.
            stored = table.read().selectExpr(
                "change_date", "busiest_task_changes AS earlier"
            )
            new_max = F.greatest("busiest_task_changes", "earlier")
            daily = (
                daily.join(stored, "change_date", "left")
                .withColumn("busiest_task_changes", new_max)
                .drop("earlier")
            )
        table.upsert(daily, ["change_date"])

    writer = (
        _compute_daily_counts(history)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, outputs, CHANGE_ACTIVITY, interval)


def stream_revision_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Update each task's revision counts, in total and up to its prediction date, from new history records."""
    tables = FolderTables(spark, source)
    outputs = Outputs(spark, output)
    maintain_revision_counts(
        tables.stream(HISTORY), tables, outputs, horizon_days
    ).awaitTermination()
    return outputs.table(REVISION_COUNTS).read()


def stream_task_current_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the status, deadline and position of every non-deleted task from the history table alone."""
    outputs = Outputs(spark, output)
    maintain_current_tasks(
        FolderTables(spark, source).stream(HISTORY), outputs
    ).awaitTermination()
    return outputs.table(CURRENT_TASKS).read()


def stream_daily_change_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track daily revision volume to detect bulk edits and runaway jobs that inflate revision counts."""
    outputs = Outputs(spark, output)
    maintain_change_activity(
        FolderTables(spark, source).stream(HISTORY), outputs
    ).awaitTermination()
    return outputs.table(CHANGE_ACTIVITY).read()


def _compute_daily_counts(history: DataFrame) -> DataFrame:
    """Count distinct revisions per day and task. Rows with a null ``task_id`` hold the daily totals."""
    task_id = F.col("history_relation_id").alias("task_id")
    change_date = to_utc_date("history_date").alias("change_date")
    revisions = drop_exact_duplicates(
        history.select("history_id", "history_type", task_id, change_date), "history_id"
    ).select(
        "change_date",
        *aliased_exprs(
            task_id="explode(array_distinct(array(task_id, NULL)))", changes="1"
        ),
        *aliased_exprs(
            **{
                name: f"int(history_type = '{code}')"
                for name, code in _CHANGE_TYPES.items()
            }
        ),
    )
    task_days = (
        history.select(task_id, change_date)
        .dropna()
        .select("change_date", F.concat_ws(" ", "*").alias("visit"))
    )
    distinct_task_days = drop_exact_duplicates(task_days, "visit").selectExpr(
        "change_date", "1 AS tasks_touched"
    )
    increments = revisions.unionByName(distinct_task_days, allowMissingColumns=True)
    return increments.groupBy("change_date", "task_id").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in _DAILY_TOTAL_COLUMNS})
    )
