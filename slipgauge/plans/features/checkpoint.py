"""Task features at the checkpoint (``prediction_date``), a fixed number of days after the planned start."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF, HORIZON_DAYS
from slipgauge.errors import ParameterError
from slipgauge.functions.dates import ceil_to_utc_date
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.keys import pack_keys, unpack_keys
from slipgauge.functions.tasks import start_state, started_late
from slipgauge.operators.gates import enforce_checks, check_violations, check_unique
from slipgauge.operators.skew import HotKeys
from slipgauge.operators.timeline import compute_interval_deltas, with_totals_as_of
from slipgauge.plans.dataset.organisation import get_positions, join_position_attributes
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.history.changes import get_task_revisions
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import FEATURES, HISTORY, TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

_IS_INCOMPLETE = "is_completed IS NOT TRUE"


def get_eligible_tasks(
    tables: SourceTables,
    as_of: date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    where: str = "true",
) -> DataFrame:
    """Return the distinct tasks, of any status, whose deadline is after their checkpoint, with row-level features."""
    if horizon_days < 0:
        raise ParameterError(
            f"the checkpoint cannot be before the planned start, but the horizon is {horizon_days}"
        )
    duration_expr = "datediff(planned_end_date, planned_start_date)"
    tasks = get_distinct_tasks(
        tables, as_of, where=f"{duration_expr} > {horizon_days:d} AND ({where})"
    ).select(
        "*",
        *aliased_exprs(
            prediction_date=f"date_add(planned_start_date, {horizon_days})",
            planned_duration_days=duration_expr,
            days_remaining_at_pred=f"{duration_expr} - {horizon_days}",
        ),
    )
    return tasks.withColumns(
        {"started_late": started_late(), "started_late_cat": start_state()}
    )


def with_revisions_before_checkpoint(
    tasks: DataFrame, tables: SourceTables
) -> DataFrame:
    """Add ``num_revisions_before_pred``: the history rows, repeats included, up to the checkpoint's opening midnight.

    The saves of ordinary tasks are shuffled once, to meet nothing but the checkpoint days. Those of a constantly saved
    task are first counted per day, which bounds them by the calendar.
    """
    revisions = get_task_revisions(tables.raw(HISTORY)).select(
        "task_id", ceil_to_utc_date("history_date").alias("known_on")
    )
    hot_revisions, other_revisions = tables.hot_keys(
        HISTORY, "history_relation_id"
    ).separate(revisions, "task_id")
    weighted = other_revisions.withColumn("count", F.lit(1)).union(
        hot_revisions.groupBy("task_id", "known_on").count()
    )
    prior_revisions = weighted.join(
        tasks.select("task_id", "prediction_date"), "task_id"
    ).filter("known_on <= prediction_date")
    counts = prior_revisions.groupBy("task_id").agg(
        *aliased_exprs(num_revisions_before_pred="sum(count)")
    )
    return tasks.join(counts, "task_id", "left").fillna(0, "num_revisions_before_pred")


def with_workload(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the position's ``holder_id`` and their ``employee_active_workload`` to eligible tasks, null without a holder.

    The workload is the number of the holder's other unfinished tasks whose planned range covers the checkpoint.
    "Unfinished" goes by a task's status today, not at the checkpoint, so for past tasks it carries some hindsight.
    """
    holders = get_positions(tables).select("position_id", "holder_id")
    incomplete_tasks = join_position_attributes(
        get_distinct_tasks(tables, where=_IS_INCOMPLETE, text=["position_id"]),
        holders,
        tables,
    )
    tasks_per_position = tables.raw(TASKS).groupBy("position_id").count()
    totals = with_totals_as_of(
        join_position_attributes(tasks, holders, tables),
        compute_interval_deltas(
            incomplete_tasks, "holder_id", "planned_start_date", "planned_end_date"
        ),
        "holder_id",
        "prediction_date",
        ["open"],
        spread_by="task_id",
        hot=HotKeys(
            tasks_per_position.join(holders, "position_id", "left"),
            "holder_id",
            weight="count",
        ),
    )
    # An eligible task's date range always includes its checkpoint, so subtract an incomplete task from its own total.
    other_task_count = F.expr(
        f"CASE WHEN holder_id IS NOT NULL THEN open - int({_IS_INCOMPLETE}) END"
    )
    return totals.withColumn("employee_active_workload", other_task_count).drop("open")


def check_deadline_after_checkpoint(tasks: DataFrame) -> DataFrame:
    """Return a check that every task's deadline is after its checkpoint, so that there is an outcome to predict."""
    return check_violations(
        "runway", tasks, "count_if(planned_end_date <= prediction_date)"
    )


def build_features(
    tables: SourceTables,
    as_of: date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    labels: DataFrame | None = None,
    where: str = "true",
) -> DataFrame:
    """Build checkpoint features and a label for each eligible task. Position and department come from the task row.

    ``labels`` is a task dataset that supplies ``calculated_overdue``; if omitted, labels are calculated for ``as_of``.
    ``where`` filters the output tasks. Excluded tasks still count toward the workload of the others.
    """
    tables = tables.packed
    tasks = with_revisions_before_checkpoint(
        get_eligible_tasks(tables, as_of, horizon_days, where), tables
    )
    if labels is not None:
        task_labels = tables.joinable(
            labels.select("task_id", "calculated_overdue"), "task_id"
        )
        tasks = tasks.drop("calculated_overdue").join(task_labels, "task_id", "left")
    return unpack_keys(
        with_workload(tasks, tables).selectExpr(*FEATURES.schema.names),
        "task_id",
        "position_id",
    )


def check_features(features: DataFrame) -> None:
    """Raise unless the feature table has one row per task and every task's deadline is after its checkpoint."""
    enforce_checks(
        check_unique("one_row_per_task", pack_keys(features, "task_id"), "task_id"),
        check_deadline_after_checkpoint(features),
    )


def feature_table(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return the labelled checkpoint features, validated and materialised for reuse across training passes."""
    features = materialize(
        build_features(open_source(spark, source), as_of, horizon_days, labels)
    )
    check_features(features)
    return features


def eligible_population(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the tasks eligible for prediction, with their checkpoint date, days remaining and start state."""
    return get_eligible_tasks(
        open_source(spark, source), horizon_days=horizon_days
    ).select(
        "task_id",
        "planned_start_date",
        "planned_end_date",
        "prediction_date",
        "planned_duration_days",
        "days_remaining_at_pred",
        "started_late",
        "started_late_cat",
    )


def revisions_before_prediction(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each eligible task's revision count as of its checkpoint. Later edits do not affect the count."""
    tables = open_source(spark, source)
    checkpoints = get_eligible_tasks(tables, horizon_days=horizon_days).select(
        "task_id", "prediction_date"
    )
    return with_revisions_before_checkpoint(checkpoints, tables)


def employee_workload(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count the assignee's other incomplete tasks scheduled on each eligible task's checkpoint date."""
    tables = open_source(spark, source)
    workloads = with_workload(
        get_eligible_tasks(tables, horizon_days=horizon_days), tables
    )
    return workloads.selectExpr(
        "task_id",
        "holder_id AS employee_id",
        "prediction_date",
        "employee_active_workload",
    )
