"""Additional risk model features that supplement the base feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF, TRAIN_FRACTION
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.encoding import with_prior_outcomes
from slipgauge.operators.joins import lookup_join, resolve_foreign_key
from slipgauge.operators.skew import HotKeys
from slipgauge.plans.dataset.organisation import with_position_department
from slipgauge.plans.features.checkpoint import get_eligible_tasks
from slipgauge.plans.features.hindsight import with_saved_start, with_saved_state
from slipgauge.plans.features.split import (
    IS_TRAIN,
    POSITION_DEPARTMENT_KEY,
    fit_department_encoding,
    with_split,
)
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import ACTIVITIES, TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

_TASK_COLUMNS = (
    "task_id",
    "position_id",
    "major_activity_id",
    "planned_start_date",
    "prediction_date",
)
_START_STATE_EXPR = """CASE
    WHEN saved_actual_start_date > prediction_date THEN 'not_started'
    WHEN saved_actual_start_date > planned_start_date THEN 'late'
    WHEN saved_actual_start_date IS NOT NULL THEN 'on_time'
    WHEN saved_status = 'not_started' THEN 'not_started'
    ELSE 'unrecorded'
END"""


def with_activity(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the ``kpi_id`` of each task's major activity, and set an orphaned ``major_activity_id`` to null."""
    activities = tables.records(ACTIVITIES, "id AS major_activity_id", "kpi_id")
    hot_keys = tables.hot_keys(TASKS, "major_activity_id")
    return resolve_foreign_key(
        tasks, activities, "major_activity_id", spread_by="task_id", hot=hot_keys
    )


def with_earlier_outcomes(
    tasks: DataFrame, train_tasks: DataFrame, key: str
) -> DataFrame:
    """Add ``prior_cases`` and ``prior_positives`` from labelled ``train_tasks`` with the same ``key`` that started earlier."""
    hot_keys = HotKeys(train_tasks, key)
    outcome_columns = ("planned_start_date", "calculated_overdue")
    return with_prior_outcomes(
        tasks, train_tasks, key, *outcome_columns, spread_by="task_id", hot=hot_keys
    )


def with_delay_variance(tasks: DataFrame, finished_tasks: DataFrame) -> DataFrame:
    """Add ``dept_delay_variance``, the sample variance of ``delay_days`` among the department's ``finished_tasks``.

    A department with fewer than two delays falls back to the global variance, or to 0 if that is also undefined.
    """
    variance = F.var_samp("delay_days").alias("dept_delay_variance")
    department_variances = materialize(
        finished_tasks.groupBy(POSITION_DEPARTMENT_KEY).agg(variance)
    )
    imputed_variance = F.coalesce(
        "dept_delay_variance", finished_tasks.agg(variance).scalar(), F.lit(0.0)
    )
    hot_keys = HotKeys(finished_tasks, POSITION_DEPARTMENT_KEY)
    joined = lookup_join(
        tasks,
        department_variances,
        POSITION_DEPARTMENT_KEY,
        spread_by="task_id",
        hot=hot_keys,
    )
    return joined.withColumn("dept_delay_variance", imputed_variance)


def refined_risk_inputs(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return each eligible task's start state as of its prediction date, with department and activity statistics.

    The start state distinguishes tasks that had ``not_started`` from those whose start was ``unrecorded``. The
    department is that of the task's position. Rates and the variance use only training tasks, and the activity rate
    only those that started earlier. If there are none, the statistic falls back to its value over all training tasks.
    """
    tables = open_source(spark, source)
    eligible_tasks = get_eligible_tasks(tables, as_of).select(
        *_TASK_COLUMNS, "calculated_overdue", "delay_days"
    )
    states = with_saved_start(with_saved_state(eligible_tasks, tables), tables)
    start_states = states.select(
        *eligible_tasks.columns, *aliased_exprs(start_state=_START_STATE_EXPR)
    )
    tasks = with_split(
        materialize(
            with_position_department(with_activity(start_states, tables), tables)
        ),
        train_share,
    )

    train_tasks = tasks.filter(IS_TRAIN)
    department_encoding = fit_department_encoding(tasks, POSITION_DEPARTMENT_KEY)
    encoded = department_encoding.apply(
        tasks, "position_dept_overdue_rate", spread_by="task_id"
    )
    enriched = with_earlier_outcomes(
        with_delay_variance(encoded, train_tasks), train_tasks, "major_activity_id"
    )
    overall_rate = F.lit(department_encoding.overall_rate).cast("double")
    return enriched.select(
        "task_id",
        "split",
        "start_state",
        F.col(POSITION_DEPARTMENT_KEY).alias("department_id"),
        "position_dept_overdue_rate",
        "dept_delay_variance",
        F.coalesce(F.try_divide("prior_positives", "prior_cases"), overall_rate).alias(
            "activity_overdue_rate"
        ),
    )
