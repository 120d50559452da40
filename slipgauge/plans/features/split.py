"""Chronological train/test split of the eligible tasks, and the department features that depend on it.

A random split would cause temporal leakage by training the model on tasks that ran after those it is tested on.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF, TRAIN_FRACTION
from slipgauge.errors import ParameterError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.encoding import TargetEncoding, with_prior_outcomes
from slipgauge.operators.splitting import TEST, TRAIN, compute_cutoff_date, assign_split
from slipgauge.plans.dataset.organisation import with_position_department
from slipgauge.plans.features.checkpoint import get_eligible_tasks
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

# Department keys available for target encoding. The task's own department is mostly null; reports use the position's.
TASK_DEPARTMENT_KEY = "department_id"
POSITION_DEPARTMENT_KEY = "position_department_id"

_DEPARTMENT_OUTCOME_COLUMNS = ("task_id", "department_id", "calculated_overdue")


def split_at_cutoff(tasks: DataFrame, cutoff: date | None) -> DataFrame:
    """Add ``split`` and ``cutoff_date``. Tasks planned to start before the cutoff go to the training set."""
    split_columns = {
        "split": assign_split("planned_start_date", cutoff),
        "cutoff_date": F.lit(cutoff).cast("date"),
    }
    return tasks.withColumns(split_columns)


def with_split(tasks: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Split at the ``train_share`` quantile of the planned start date. Tasks on the cutoff date go to the test set."""
    return split_at_cutoff(
        tasks, compute_cutoff_date(tasks, "planned_start_date", train_share)
    )


def split_eligible_tasks(
    tables: SourceTables, as_of: date, train_share: float, *columns: str
) -> DataFrame:
    """Select the planned start date and the given ``columns`` from the eligible tasks, then assign the split.

    The selection is materialized first so that deduplication runs once for the cutoff and all later passes.
    """
    return with_split(
        materialize(
            get_eligible_tasks(tables, as_of).select(*columns, "planned_start_date")
        ),
        train_share,
    )


def with_department_key(tasks: DataFrame, tables: SourceTables, key: str) -> DataFrame:
    """Validate that ``key`` is one of the two department keys, and add the position's department if the column is missing."""
    if key not in (TASK_DEPARTMENT_KEY, POSITION_DEPARTMENT_KEY):
        raise ParameterError(
            f"the department key must be {TASK_DEPARTMENT_KEY} or {POSITION_DEPARTMENT_KEY}, not {key}"
        )
    return (
        tasks
        if key in tasks.columns
        else materialize(with_position_department(tasks, tables))
    )


def fit_department_encoding(
    tasks: DataFrame, key: str = TASK_DEPARTMENT_KEY
) -> TargetEncoding:
    """Fit a target encoding of the overdue rate per department ``key`` on the training split of ``tasks``."""
    return TargetEncoding.learn(tasks.filter(IS_TRAIN), key, "calculated_overdue")


def time_split(
    spark: SparkSession, source: Source, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the train/test assignment of each eligible task and the exact cutoff date."""
    return split_eligible_tasks(
        open_source(spark, source), AS_OF, train_share, "task_id"
    )


def department_target_encoding(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
    department_key: str = TASK_DEPARTMENT_KEY,
) -> DataFrame:
    """Encode each eligible task with its department's training overdue rate, falling back to the overall rate."""
    tables = open_source(spark, source)
    split_tasks = split_eligible_tasks(
        tables, as_of, train_share, "position_id", *_DEPARTMENT_OUTCOME_COLUMNS
    )
    tasks = with_department_key(split_tasks, tables, department_key)
    rate_column = "dept_historical_overdue_rate"
    encoded = fit_department_encoding(tasks, department_key).apply(
        tasks, rate_column, spread_by="task_id"
    )
    return encoded.select(
        "task_id",
        "split",
        F.col(department_key).alias("department_id"),
        rate_column,
        "used_global_rate",
    )


def department_prior_overdue_rate(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return, for each eligible task, the count and overdue rate of its department's training tasks that started earlier."""
    tables = open_source(spark, source)
    tasks = split_eligible_tasks(
        tables, as_of, train_share, *_DEPARTMENT_OUTCOME_COLUMNS
    )
    prior_outcomes = with_prior_outcomes(
        tasks,
        tasks.filter(IS_TRAIN),
        "department_id",
        "planned_start_date",
        "calculated_overdue",
        spread_by="task_id",
        hot=tables.hot_keys(TASKS, "department_id"),
    )
    prior_stats = aliased_exprs(
        prior_tasks="prior_cases",
        prior_overdue_rate="try_divide(prior_positives, prior_cases)",
    )
    return prior_outcomes.select("task_id", "department_id", *prior_stats)
