"""Candidate features for the risk model, and a comparison against the current model.

The current model puts all unknown starts in one category. The candidates distinguish a start that was never recorded
from one after the checkpoint, and add two context features: the variance of the department's completion delays, and
the overdue rate of earlier tasks in the same major activity.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import ALERT_THRESHOLD, AS_OF, TRAIN_FRACTION
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.tasks import delay_days
from slipgauge.model.matrix import (
    FeatureMatrix,
    get_feature_names,
    build_feature_matrix,
)
from slipgauge.model.risk import DEFAULT_BOOSTING_PARAMS, Boosting, RiskModel
from slipgauge.model.training import TrainingResult
from slipgauge.operators.frames import union_all
from slipgauge.operators.splitting import compute_cutoff_date
from slipgauge.plans.dataset.organisation import with_position_department
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.refined import (
    with_activity,
    with_delay_variance,
    with_earlier_outcomes,
)
from slipgauge.plans.features.split import IS_TRAIN, split_at_cutoff
from slipgauge.runtime.session import map_concurrently
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.schemas import TASKS
from slipgauge.sources.tables import Source, SourceTables, open_source

_CONTEXT_FEATURES = ("dept_delay_variance", "activity_overdue_rate")
_START_FEATURES = {
    "start_never_recorded": "int(actual_start_date IS NULL)",
    "started_after_checkpoint": "int((actual_start_date > prediction_date) IS TRUE)",
}

# Pseudo-count, in tasks, given to the parent level's rate when smoothing a base rate.
_SMOOTHING_WEIGHT = 10


def with_candidate_features(
    matrix: FeatureMatrix, tables: SourceTables
) -> FeatureMatrix:
    """Add the candidate features to a feature matrix. None of them depends on test-set outcomes."""
    task_activities = tables.records(TASKS, "id AS task_id", "major_activity_id")
    tasks_df = materialize(
        with_position_department(
            with_activity(matrix.rows.join(task_activities, "task_id"), tables), tables
        )
    )
    finished_df = tasks_df.filter(
        f"{IS_TRAIN} AND actual_end_date < cutoff_date"
    ).withColumn("delay_days", delay_days())
    enriched_df = with_delay_variance(
        _with_base_rate(tasks_df, matrix.values.departments.overall_rate), finished_df
    )
    return replace(
        matrix,
        rows=materialize(enriched_df.select("*", *aliased_exprs(**_START_FEATURES))),
    )


def refined_risk_model(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold: float = ALERT_THRESHOLD,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Fit the model with and without the candidate features on the same split, and compare their test metrics.

    On the checkpoint date, a late start is indistinguishable from one that will never be recorded. The ``refined``
    variant relies on that distinction; ``refined_context_only`` shows the gain achievable when scoring on that date.
    """
    tables = open_source(spark, source)
    features = feature_table(spark, tables, as_of)
    cutoff = compute_cutoff_date(features, "planned_start_date", TRAIN_FRACTION)
    matrix = with_candidate_features(
        build_feature_matrix(split_at_cutoff(features, cutoff)), tables
    )
    states = matrix.values.start_states
    variants = {
        "original": get_feature_names(states),
        "refined_context_only": (*get_feature_names(states), *_CONTEXT_FEATURES),
        "refined": (
            *get_feature_names(state for state in states if state != "unknown"),
            *_CONTEXT_FEATURES,
            *_START_FEATURES,
        ),
    }

    def evaluate_variant(name: str) -> DataFrame:
        training_result = TrainingResult(
            matrix, RiskModel.fit(matrix, boosting, variants[name]), cutoff
        )
        return training_result.metrics((threshold,)).select(
            F.lit(name).alias("model"),
            F.lit(len(variants[name])).alias("num_inputs"),
            "*",
        )

    results = materialize(
        union_all(map_concurrently(spark, evaluate_variant, variants))
    )
    original_auc = results.filter("model = 'original'").select("roc_auc").scalar()
    return results.withColumn("roc_auc_gain", F.col("roc_auc") - original_auc)


def _with_base_rate(tasks_df: DataFrame, overall_rate: float | None) -> DataFrame:
    """Add the overdue rate of earlier training tasks, smoothed hierarchically: overall, then KPI, then activity."""
    result_df = tasks_df.withColumn(
        "activity_overdue_rate", F.lit(overall_rate).cast("double")
    )
    smoothed_rate = f"(prior_positives + {_SMOOTHING_WEIGHT} * activity_overdue_rate) / (prior_cases + {_SMOOTHING_WEIGHT})"
    for key in ("kpi_id", "major_activity_id"):
        prior_counts_df = with_earlier_outcomes(
            result_df, tasks_df.filter(IS_TRAIN), key
        )
        result_df = prior_counts_df.withColumn(
            "activity_overdue_rate", F.expr(smoothed_rate)
        ).drop("prior_cases", "prior_positives")
    return result_df
