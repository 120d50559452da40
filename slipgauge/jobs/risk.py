"""Jobs that train the risk model, evaluate its scores and score active tasks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import ALERT_THRESHOLD, AS_OF, REVIEW_THRESHOLDS, TRAIN_FRACTION
from slipgauge.jobs.dataset import load_or_export_dataset
from slipgauge.jobs.stages import publish_all, build_run_summary
from slipgauge.model import review
from slipgauge.model.risk import DEFAULT_BOOSTING_PARAMS, Boosting, RiskModel
from slipgauge.model.training import (
    TrainingResult,
    load_or_train_model,
    train_risk_model,
)
from slipgauge.plans.dataset.tasks import get_distinct_tasks
from slipgauge.plans.features.checkpoint import build_features, feature_table
from slipgauge.plans.features.split import TASK_DEPARTMENT_KEY, with_department_key
from slipgauge.runtime.session import run_concurrently
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.published import Outputs
from slipgauge.sources.tables import Source, open_source

MODEL_OUTPUT = "risk_model"
SCORES_TABLE = "risk_scores"
TRAINING_SUMMARY_TABLE = "risk_training_run"
EVALUATION_TABLE = "score_evaluation_report"
SCORE_DISTRIBUTION_TABLE = "score_summary"


def risk_training_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    export: str | None = None,
    train_share: float = TRAIN_FRACTION,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    department_key: str = TASK_DEPARTMENT_KEY,
) -> DataFrame:
    """Train the risk model and publish it with its test scores, feature importances and per-threshold metrics.

    Features come from the source tables and labels from the dataset's CSV ``export``, so that the training labels
    match the reported ones. If no ``export`` is given, a new one is created. Returns the metrics.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    labels_df = load_or_export_dataset(tables, export, outputs.folder, as_of)
    features_df = with_department_key(
        feature_table(spark, tables, as_of, labels=labels_df), tables, department_key
    )
    publish_training_outputs(
        train_risk_model(features_df, boosting, train_share, department_key), outputs
    )
    return outputs.table(TRAINING_SUMMARY_TABLE).read()


def publish_training_outputs(
    training_result: TrainingResult, outputs: Outputs
) -> list[str]:
    """Save the model and publish its metrics, test scores and feature importances. Returns the table names."""
    builders = {
        TRAINING_SUMMARY_TABLE: training_result.summary,
        SCORES_TABLE: training_result.scores,
        "feature_importances": lambda: training_result.model.importances(outputs.spark),
    }
    save_model = partial(
        training_result.model.save, outputs.spark, outputs.path(MODEL_OUTPUT)
    )
    run_concurrently(outputs.spark, save_model, partial(publish_all, outputs, builders))
    return list(builders)


def model_score_review(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    model: str | None = None,
    thresholds: Sequence[float] = REVIEW_THRESHOLDS,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Publish the model's test scores, per-threshold metrics and score distribution to assess threshold sensitivity.

    ``model`` is the directory of a saved model; if omitted, one is trained and saved first. Scoring always uses the
    saved model. Returns the confusion matrix and metrics for each threshold, with summary statistics of all scores.
    """
    outputs = Outputs(spark, output)
    training_result = load_or_train_model(
        open_source(spark, source), as_of, model, boosting
    )
    if model is None:
        training_result.model.save(spark, outputs.path(MODEL_OUTPUT))
        training_result = replace(
            training_result, model=RiskModel.load(spark, outputs.path(MODEL_OUTPUT))
        )
    scores_df = outputs.table(SCORES_TABLE).replace(training_result.scores())
    metrics_df, distribution_df = run_concurrently(
        spark,
        lambda: outputs.table(EVALUATION_TABLE).replace(
            review.threshold_report(scores_df, thresholds)
        ),
        lambda: outputs.table(SCORE_DISTRIBUTION_TABLE).replace(
            review.score_distribution(scores_df)
        ),
    )
    return metrics_df.withColumn(
        "summary", distribution_df.select(F.struct("*")).scalar()
    ).selectExpr(
        "threshold",
        "summary.cases",
        "true_positives + false_negatives AS overdue_cases",
        *metrics_df.drop("threshold").columns,
        *[f"summary.{name}" for name in distribution_df.drop("cases").columns],
    )


def review_scores(
    spark: SparkSession, source: Source, output: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Publish and list detailed evaluation reports for the test scores that a training run wrote to ``output``."""
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    tasks_df = get_distinct_tasks(tables).select(
        "task_id", "position_id", "planned_start_date"
    )
    scored_df = materialize(
        outputs.table(SCORES_TABLE).read().join(tasks_df, "task_id", "left")
    )
    builders = {
        EVALUATION_TABLE: lambda: review.threshold_report(scored_df),
        "threshold_curve": lambda: review.workload_trade_off(scored_df),
        SCORE_DISTRIBUTION_TABLE: lambda: review.score_distribution(scored_df),
        "score_calibration": lambda: review.calibration_report(scored_df),
        "department_ranking_metrics": lambda: review.evaluate_by_department(
            scored_df, tables, threshold
        ),
        "approx_score_metrics": lambda: review.evaluate_by_month(scored_df),
    }
    publish_all(outputs, builders)
    return build_run_summary(outputs, {"review": builders})


def active_task_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    model: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Score active tasks that have reached their checkpoint but are not overdue, and flag high-risk ones for review.

    ``model`` is the directory of a saved model; if omitted, one is trained and saved first. Scoring always uses the
    saved model. Publishes and returns all scored tasks; the flagged ones are also published as ``review_list``.
    """
    tables = open_source(spark, source)
    outputs = Outputs(spark, output)
    if model is None:
        model = outputs.path(MODEL_OUTPUT)
        train_risk_model(feature_table(spark, tables, as_of), boosting).model.save(
            spark, model
        )
    as_of_lit = F.lit(as_of)
    not_overdue_df = build_features(
        tables, as_of, where=f"NOT is_completed AND planned_end_date >= DATE '{as_of}'"
    )
    active_df = materialize(
        not_overdue_df.filter(F.col("prediction_date") <= as_of_lit)
    )
    risk_model = RiskModel.load(spark, model)
    predictions_df = risk_model.score(
        with_department_key(active_df, tables, risk_model.values.departments.key)
    )
    scored_df = outputs.table("active_task_risk").replace(
        predictions_df.select(
            "task_id",
            "planned_end_date",
            F.datediff("planned_end_date", as_of_lit).alias("days_to_deadline"),
            "predicted_proba",
            (F.col("predicted_proba") >= threshold).alias("flagged"),
        )
    )
    outputs.table("review_list").replace(
        scored_df.filter("flagged").orderBy(F.desc("predicted_proba"), "task_id")
    )
    return scored_df
