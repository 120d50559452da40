"""Point-in-time task state and workload at the checkpoint.

The feature table reads a task's deadline, start and assignee, and the status of the assignee's other tasks, from
current records. These queries reconstruct the historical values from the task and position history tables. The state
on a given date is the latest revision up to 00:00 UTC on that date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipgauge.defaults import HORIZON_DAYS
from slipgauge.functions.dates import ceil_to_utc_date, utc_start_of_day
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.asof import asof_join
from slipgauge.operators.dedup import get_latest_per_key
from slipgauge.operators.runs import compute_value_runs
from slipgauge.operators.timeline import compute_span_deltas, with_totals_as_of
from slipgauge.plans.features.checkpoint import get_eligible_tasks
from slipgauge.plans.history.changes import (
    REVISION_ORDER,
    get_position_revisions,
    get_task_revisions,
)
from slipgauge.runtime.workspace import materialize, supersede
from slipgauge.sources.schemas import HISTORY, POSITION_HISTORY, SAVED_STARTS, TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

IS_RECORD_PRESENT = "record_state = 'present'"

# Maps each workload metric to the condition under which an incomplete task counts toward it at its own checkpoint.
_WORKLOAD_CONDITIONS = {
    "open_tasks": "true",
    "scheduled_tasks": "saved_end_date >= prediction_date",
    "past_due_tasks": "saved_end_date < prediction_date",
}


def with_saved_state(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``record_state``, ``saved_status``, ``saved_end_date``, ``saved_position_id`` and ``history_id`` to tasks.

    The state is ``present``, ``deleted``, or ``unsaved`` if the task has no revision as of ``prediction_date``. The
    other columns are null unless the state is ``present``.
    """
    revisions = get_task_revisions(tables.raw(HISTORY)).select(
        "task_id",
        *REVISION_ORDER,
        *aliased_exprs(record_state="if(is_deletion, 'deleted', 'present')"),
        *aliased_exprs(
            **{
                f"saved_{name}": f"if(is_deletion, NULL, {name})"
                for name in ("status", "end_date", "position_id")
            }
        ),
    )
    hot_keys = tables.hot_keys(HISTORY, "history_relation_id")
    checkpoint_ts = utc_start_of_day("prediction_date")
    joined = asof_join(
        tasks,
        revisions,
        "task_id",
        checkpoint_ts,
        REVISION_ORDER,
        spread_by="task_id",
        hot=hot_keys,
    )
    task_states = joined.drop("history_date").fillna("unsaved", "record_state")
    return task_states.withColumn(
        "history_id", F.expr(f"if({IS_RECORD_PRESENT}, history_id, NULL)")
    )


def with_saved_start(task_states: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``saved_actual_start_date`` from the same revision to the output of :func:`with_saved_state`."""
    non_null_starts = tables.raw(SAVED_STARTS).filter("actual_start_date IS NOT NULL")
    start_dates = non_null_starts.select(
        *aliased_exprs(save="history_id", start="actual_start_date")
    ).dropDuplicates(["save"])
    # To avoid null-key skew, tasks without a revision join on a hash of their id, and any match is discarded.
    joined = task_states.join(
        start_dates,
        F.coalesce("history_id", F.xxhash64("task_id")) == F.col("save"),
        "left",
    )
    return joined.select(
        *task_states.columns,
        *aliased_exprs(saved_actual_start_date=f"if({IS_RECORD_PRESENT}, start, NULL)"),
    )


def with_point_in_time_workload(
    task_states: DataFrame, tables: SourceTables
) -> DataFrame:
    """Add the columns of :func:`workload_without_hindsight` to the output of :func:`with_saved_state`."""
    holder_history = get_position_revisions(tables.raw(POSITION_HISTORY)).selectExpr(
        "position_id AS saved_position_id",
        "saved_holder_id AS employee_id",
        "history_date",
        "history_id AS save",
    )
    materialized = materialize(task_states)
    checkpoint_ts = utc_start_of_day("prediction_date")
    joined = asof_join(
        materialized,
        holder_history,
        "saved_position_id",
        checkpoint_ts,
        ["history_date", "save"],
        spread_by="task_id",
    )
    tasks = supersede(materialized, joined.drop("history_date", "save"))
    deltas = _compute_employee_deltas(tables)
    totals = with_totals_as_of(
        tasks,
        deltas,
        "employee_id",
        "prediction_date",
        list(_WORKLOAD_CONDITIONS),
        spread_by="task_id",
    )
    other_task_counts = {
        metric: F.expr(
            f"if(employee_id IS NULL, NULL, {metric} - if(NOT saved_status <=> 'completed' AND {condition}, 1, 0))"
        )
        for metric, condition in _WORKLOAD_CONDITIONS.items()
    }
    return totals.withColumns(other_task_counts)


def task_state_at_checkpoint(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each eligible task's status, deadline, position and start as of its checkpoint, and what changed since."""
    tables = open_source(spark, source)
    current_tasks = get_eligible_tasks(tables, horizon_days=horizon_days)
    task_states = with_saved_state(
        current_tasks.select(
            "task_id", "prediction_date", "planned_end_date", "position_id"
        ),
        tables,
    )
    return with_saved_start(task_states, tables).select(
        "task_id",
        "prediction_date",
        "record_state",
        "saved_status",
        "saved_end_date",
        "saved_position_id",
        "saved_actual_start_date",
        *aliased_exprs(
            deadline_shift_days="datediff(planned_end_date, saved_end_date)",
            reassigned_since=f"if({IS_RECORD_PRESENT}, NOT position_id <=> saved_position_id, NULL)",
        ),
    )


def workload_without_hindsight(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count the assignee's other tasks that existed and were incomplete as of each eligible task's checkpoint.

    ``employee_id`` is the holder of the task's position, both as of the checkpoint; without one, the counts are null.
    ``open_tasks`` counts the incomplete tasks of all the positions they held, regardless of deadline. Of those,
    ``scheduled_tasks`` had reached their planned start but not passed the deadline recorded at the time, and
    ``past_due_tasks`` had passed it.
    """
    tables = open_source(spark, source)
    checkpoints = get_eligible_tasks(tables, horizon_days=horizon_days).select(
        "task_id", "prediction_date"
    )
    workloads = with_point_in_time_workload(
        with_saved_state(checkpoints, tables), tables
    )
    return workloads.select(
        "task_id", "employee_id", "prediction_date", *_WORKLOAD_CONDITIONS
    )


def _compute_position_deltas(tables: SourceTables) -> DataFrame:
    """Compute the daily change in each position's workload metrics."""
    assignment_expr = "CASE WHEN NOT is_deletion AND NOT status <=> 'completed' THEN struct(position_id, end_date) END"
    revisions = get_task_revisions(tables.raw(HISTORY)).withColumn(
        "assignment", F.expr(assignment_expr)
    )
    runs = compute_value_runs(
        revisions, "task_id", *REVISION_ORDER, "assignment"
    ).filter("assignment IS NOT NULL")
    date_bounds = [
        ceil_to_utc_date("began").alias("since"),
        ceil_to_utc_date("ended").alias("until"),
    ]
    # Drop runs that do not span midnight before the join, which limits a frequently updated task to one run per day.
    cross_day_runs = runs.select("task_id", "assignment.*", *date_bounds).filter(
        "NOT since <=> until"
    )
    spans = cross_day_runs.join(
        tables.records(TASKS, "id AS task_id", "start_date"), "task_id", "left"
    ).selectExpr(
        "position_id",
        f"""stack(3,
            since, until, 1, 0, 0,
            if(start_date <= end_date, greatest(since, start_date), NULL), least(until, end_date + 1), 0, 1, 0,
            if(end_date IS NOT NULL, greatest(since, end_date + 1), NULL), until, 0, 0, 1
        ) AS (since, until, {", ".join(_WORKLOAD_CONDITIONS)})""",
    )
    return compute_span_deltas(spans, "position_id", list(_WORKLOAD_CONDITIONS))


def _compute_employee_deltas(tables: SourceTables) -> DataFrame:
    """Compute the daily change in each employee's workload metrics. A position's workload moves to its new holder."""
    revisions = get_position_revisions(tables.raw(POSITION_HISTORY)).withColumn(
        "day", ceil_to_utc_date("history_date")
    )
    latest_per_day = get_latest_per_key(
        revisions, ["position_id", "day"], REVISION_ORDER
    )
    holders = latest_per_day.select(
        "position_id", "day", F.struct("saved_holder_id").alias("holder")
    )
    day_window = Window.partitionBy("position_id").orderBy("day")
    spans = (
        _compute_position_deltas(tables)
        .join(holders, ["position_id", "day"], "full")
        .select(
            F.last("holder", ignorenulls=True)
            .over(day_window)["saved_holder_id"]
            .alias("employee_id"),
            F.col("day").alias("since"),
            F.lead("day").over(day_window).alias("until"),
            *[
                F.sum(metric).over(day_window).alias(metric)
                for metric in _WORKLOAD_CONDITIONS
            ],
        )
    )
    return compute_span_deltas(spans, "employee_id", list(_WORKLOAD_CONDITIONS))
