"""Diagnostics for the label and for the start state, the risk model's most important feature.

The shared transformations take eligible tasks or a feature table after the train/test split.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF, TRAIN_FRACTION
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.metrics import evaluate_rules
from slipgauge.plans.features.split import IS_TEST, IS_TRAIN, split_eligible_tasks
from slipgauge.sources.tables import Source, open_source

_START_UNKNOWN = "started_late IS NULL"
_BASELINES = {"not_started": _START_UNKNOWN, "flag_all": "true"}


def label_shares(tasks: DataFrame) -> DataFrame:
    """Return the count and share of each label, over all labelled tasks and within each split."""
    counts = (
        tasks.filter("calculated_overdue IS NOT NULL")
        .groupBy("split", "calculated_overdue")
        .count()
    )
    scoped_counts = counts.withColumn("scope", F.expr("explode(array('all', split))"))
    totals = scoped_counts.groupBy("scope", "calculated_overdue").agg(
        *aliased_exprs(tasks="sum(count)")
    )
    return totals.withColumn(
        "share", F.col("tasks") / F.sum("tasks").over(Window.partitionBy("scope"))
    )


def outcomes_by_start_state(tasks: DataFrame) -> DataFrame:
    """Return task counts per start state, with the overdue and on-time rates of its labelled training tasks."""
    return tasks.groupBy("started_late_cat").agg(
        *aliased_exprs(
            eligible_tasks="count(*)",
            train_tasks=f"count_if({IS_TRAIN})",
            overdue_share=f"avg(int(calculated_overdue)) FILTER (WHERE {IS_TRAIN})",
            on_time_share=f"avg(int(NOT calculated_overdue)) FILTER (WHERE {IS_TRAIN})",
        )
    )


def unknown_starts(tasks: DataFrame) -> DataFrame:
    """Count tasks with an unknown start by cause, and those in the training set that also have no position."""
    return tasks.filter(_START_UNKNOWN).agg(
        *aliased_exprs(
            unknown_starts="count(*)",
            never_recorded="count_if(actual_start_date IS NULL)",
            started_after_checkpoint="count(actual_start_date)",
            train_unknown=f"count_if({IS_TRAIN})",
            train_unknown_no_position=f"count_if({IS_TRAIN} AND position_id IS NULL)",
        )
    )


def class_balance(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return the overdue label distribution, to show class imbalance and any shift between train and test periods."""
    return label_shares(
        split_eligible_tasks(
            open_source(spark, source), as_of, train_share, "calculated_overdue"
        )
    )


def start_state_crosstab(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Cross-tabulate the start state at the checkpoint against the outcome, to validate the model's main signal."""
    tasks = split_eligible_tasks(
        open_source(spark, source),
        as_of,
        train_share,
        "started_late_cat",
        "calculated_overdue",
    )
    return outcomes_by_start_state(tasks)


def unknown_start_causes(
    spark: SparkSession, source: Source, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Break down unknown starts into missing data and late starts, and show whether unassigned tasks explain them."""
    columns = ("started_late", "actual_start_date", "position_id")
    return unknown_starts(
        split_eligible_tasks(open_source(spark, source), AS_OF, train_share, *columns)
    )


def early_warning_rule(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Evaluate the baselines that a model must beat on the test set: flag tasks not yet started, or flag all tasks."""
    tasks = split_eligible_tasks(
        open_source(spark, source),
        as_of,
        train_share,
        "started_late",
        "calculated_overdue",
    )
    return evaluate_rules(tasks.filter(IS_TEST), "calculated_overdue", _BASELINES)
