"""Train and evaluate the risk model on a time-based train/test split."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipgauge.defaults import (
    ALERT_THRESHOLD,
    AS_OF,
    TRAIN_FRACTION,
    TRAINING_THRESHOLDS,
)
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.model.matrix import FeatureMatrix, build_feature_matrix
from slipgauge.model.risk import DEFAULT_BOOSTING_PARAMS, Boosting, RiskModel
from slipgauge.operators.metrics import evaluate_thresholds
from slipgauge.operators.splitting import compute_cutoff_date
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import (
    TASK_DEPARTMENT_KEY,
    split_at_cutoff,
    with_department_key,
)
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.tables import Source, SourceTables, open_source

_SAMPLES_PER_ERROR_TYPE = 3


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its feature matrix and train/test cutoff date."""

    matrix: FeatureMatrix
    model: RiskModel
    cutoff: date

    def scored_test(self) -> DataFrame:
        """Return the test set with ``predicted_proba`` added."""
        return self.model.predict(self.matrix.test)

    def scores(self) -> DataFrame:
        """Return the label and score of each test task."""
        return self.scored_test().selectExpr(
            "task_id", "label AS actual_overdue", "predicted_proba"
        )

    def metrics(self, thresholds: tuple[float, ...]) -> DataFrame:
        """Return unrounded test metrics per threshold, with the row counts of both splits."""
        count_exprs = aliased_exprs(
            train_rows=f"{self.matrix.train_rows}L",
            test_rows="review_workload + false_negatives + true_negatives",
            test_overdue="true_positives + false_negatives",
        )
        return evaluate_thresholds(
            self.scored_test(), "label", "predicted_proba", thresholds
        ).select("*", *count_exprs)

    def summary(self, thresholds: tuple[float, ...] = TRAINING_THRESHOLDS) -> DataFrame:
        """Return a per-threshold summary for managers, with confusion counts and rounded metrics."""
        return self.metrics(thresholds).select(
            "threshold",
            F.lit(self.cutoff).alias("cutoff_date"),
            "train_rows",
            "test_rows",
            "test_overdue",
            *aliased_exprs(
                correctly_flagged_overdue="true_positives",
                missed_overdue="false_negatives",
                on_time_flagged_incorrectly="false_positives",
            ),
            "review_workload",
            *[
                F.round(name, 3).alias(name)
                for name in ("precision", "recall", "f1", "accuracy", "roc_auc")
            ],
        )

    def errors(self, threshold: float = ALERT_THRESHOLD) -> DataFrame:
        """Return misclassified test tasks with their features. ``is_sample`` flags the earliest few per error type."""
        misclassified_df = self.scored_test().filter(
            (F.col("predicted_proba") >= threshold) != F.col("calculated_overdue")
        )
        errors_df = materialize(
            misclassified_df.selectExpr(
                "task_id",
                "if(calculated_overdue, 'false_negative', 'false_positive') AS error_kind",
                "planned_start_date",
                "started_late_cat",
                "planned_duration_days",
                "days_remaining_at_pred",
                "task_weight",
                "dept_historical_overdue_rate",
                "employee_active_workload",
                "predicted_proba",
            )
        )
        # Spark also applies the row_number limit before the shuffle, so no Spark task receives a whole error type.
        row_num = F.row_number().over(
            Window.partitionBy("error_kind").orderBy("planned_start_date", "task_id")
        )
        samples_df = errors_df.select("task_id", row_num.alias("place")).filter(
            F.col("place") <= _SAMPLES_PER_ERROR_TYPE
        )
        joined_df = errors_df.join(F.broadcast(samples_df), "task_id", "left")
        return joined_df.select(
            *errors_df.columns, *aliased_exprs(is_sample="place IS NOT NULL")
        )


def train_risk_model(
    features: DataFrame,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    train_share: float = TRAIN_FRACTION,
    department_key: str = TASK_DEPARTMENT_KEY,
) -> TrainingResult:
    """Split a feature table chronologically, build the feature matrix and fit the model."""
    cutoff = compute_cutoff_date(features, "planned_start_date", train_share)
    matrix = build_feature_matrix(split_at_cutoff(features, cutoff), department_key)
    return TrainingResult(matrix, RiskModel.fit(matrix, boosting), cutoff)


def load_or_train_model(
    tables: SourceTables, as_of: date, model: str | None, boosting: Boosting
) -> TrainingResult:
    """Load the model from the ``model`` directory and split the tasks at its cutoff, or train one if it is None."""
    features = feature_table(tables.spark, tables, as_of)
    if model is None:
        return train_risk_model(features, boosting)
    saved_model = RiskModel.load(tables.spark, model)
    split_df = split_at_cutoff(
        with_department_key(features, tables, saved_model.values.departments.key),
        saved_model.values.cutoff,
    )
    return TrainingResult(
        build_feature_matrix(split_df, saved=saved_model.values),
        saved_model,
        saved_model.values.cutoff,
    )


def risk_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    model: str | None = None,
) -> DataFrame:
    """Return each test task's overdue probability, from a saved or new model trained only on earlier tasks."""
    return load_or_train_model(
        open_source(spark, source), as_of, model, boosting
    ).scores()


def feature_importances(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    model: str | None = None,
) -> DataFrame:
    """Return the feature importances of a saved or newly trained model."""
    risk_model = (
        RiskModel.load(spark, model)
        if model
        else train_risk_model(feature_table(spark, source, as_of), boosting).model
    )
    return risk_model.importances(spark)


def model_error_analysis(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold: float = ALERT_THRESHOLD,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    model: str | None = None,
) -> DataFrame:
    """Return a saved or new model's false positives and false negatives on the test set, with their features."""
    return load_or_train_model(
        open_source(spark, source), as_of, model, boosting
    ).errors(threshold)
