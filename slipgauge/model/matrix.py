"""Encode a feature table as the numeric feature matrix used for training."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import AS_OF, TRAIN_FRACTION
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.tasks import START_STATES
from slipgauge.operators.distributions import describe
from slipgauge.operators.encoding import TargetEncoding, one_hot_encode
from slipgauge.operators.gates import check_not_null, enforce_checks
from slipgauge.operators.splitting import TEST, TRAIN
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import (
    IS_TEST,
    IS_TRAIN,
    TASK_DEPARTMENT_KEY,
    fit_department_encoding,
    with_split,
)
from slipgauge.runtime.session import run_concurrently
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.tables import Source

_START_STATE_PREFIX = "startcat_"
_DEPARTMENT_RATE_COL = "dept_historical_overdue_rate"

# Features shared by all models. A one-hot indicator is appended for each start state seen in training.
BASE_FEATURES = (
    "planned_duration_days",
    "days_remaining_at_pred",
    "task_weight",
    "is_planned",
    "is_cross_department",
    "num_revisions_before_pred",
    "dept_historical_overdue_rate",
    "employee_active_workload",
)


def get_feature_names(start_states: Iterable[str] = START_STATES) -> tuple[str, ...]:
    """Return the feature names of a model trained on the given start states."""
    return (*BASE_FEATURES, *[_START_STATE_PREFIX + state for state in start_states])


@dataclass(frozen=True)
class PreprocessingParams:
    """Preprocessing parameters that are fitted on the training set and needed to score new tasks."""

    departments: TargetEncoding
    start_states: tuple[str, ...]
    median_weight: float
    # The training set consists of the tasks planned to start before this date.
    cutoff: date | None

    def encode(
        self, features: DataFrame, missing_weight: Column | None = None
    ) -> DataFrame:
        """Encode all features as numbers. By default, missing weights are imputed with the training median."""
        imputed_weight = (
            F.lit(self.median_weight) if missing_weight is None else missing_weight
        )
        return self.departments.apply(
            features, _DEPARTMENT_RATE_COL, spread_by="task_id"
        ).withColumns(
            {
                "task_weight": F.coalesce(
                    F.col("task_weight").cast("double"), imputed_weight
                ),
                "is_planned": F.expr("int(is_planned IS TRUE)"),
                "is_cross_department": F.expr("int(is_cross_department IS TRUE)"),
                "employee_active_workload": F.expr(
                    "coalesce(employee_active_workload, 0)"
                ),
                **one_hot_encode(
                    "started_late_cat",
                    START_STATES,
                    self.start_states,
                    _START_STATE_PREFIX,
                ),
            }
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """The encoded, labelled rows of both splits, with ``label`` and ``row_weight``, and the training class counts."""

    rows: DataFrame
    values: PreprocessingParams
    train_overdue: int
    train_on_time: int

    @property
    def train_rows(self) -> int:
        return self.train_overdue + self.train_on_time

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(IS_TEST)


def build_feature_matrix(
    features: DataFrame,
    department_key: str = TASK_DEPARTMENT_KEY,
    saved: PreprocessingParams | None = None,
) -> FeatureMatrix:
    """Encode the labelled rows of a split feature table and validate that no feature is null.

    Encodings and class weights are fitted on the training set only. Missing weights are imputed with the median of
    their own split, which leaks no labels. Overdue training rows are weighted to balance the classes. If ``saved``
    preprocessing parameters are given, they are reused and no encoding is fitted.
    """
    labelled_df = features.filter("calculated_overdue IS NOT NULL")
    class_counts = aliased_exprs(
        overdue="count_if(calculated_overdue)",
        on_time="count_if(NOT calculated_overdue)",
    )
    state_flags = aliased_exprs(
        **{
            f"has_{state}": f"bool_or(started_late_cat = '{state}')"
            for state in START_STATES
        }
    )
    train_stats, medians, department_encoding = run_concurrently(
        features.sparkSession,
        labelled_df.filter(IS_TRAIN)
        .agg(*class_counts, *state_flags, *aliased_exprs(cutoff="max(cutoff_date)"))
        .first,
        lambda: _median_weights(labelled_df),
        lambda: (
            saved.departments
            if saved
            else fit_department_encoding(labelled_df, department_key)
        ),
    )
    seen_states = tuple(state for state in START_STATES if train_stats[f"has_{state}"])
    preprocessing = saved or PreprocessingParams(
        department_encoding, seen_states, medians[TRAIN], train_stats.cutoff
    )

    encoded_df = preprocessing.encode(
        labelled_df, F.when(F.expr(IS_TRAIN), medians[TRAIN]).otherwise(medians[TEST])
    )
    class_weight = f"if(calculated_overdue, try_divide({train_stats.on_time}, {train_stats.overdue}), 1D)"
    target_exprs = aliased_exprs(
        label="int(calculated_overdue)",
        row_weight=f"CASE WHEN {IS_TRAIN} THEN {class_weight} END",
    )
    matrix_df = materialize(encoded_df.select("*", *target_exprs))

    # An empty training set has no fallback rate. Allow nulls here, because fitting raises a clearer error.
    nullable_cols = (
        {_DEPARTMENT_RATE_COL}
        if preprocessing.departments.overall_rate is None
        else set()
    )
    enforce_checks(
        check_not_null(
            "matrix_complete",
            matrix_df,
            sorted({*get_feature_names(), "label"} - nullable_cols),
        )
    )
    return FeatureMatrix(
        matrix_df, preprocessing, train_stats.overdue, train_stats.on_time
    )


def model_matrix(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return the encoded training and test rows exactly as they are passed to the model."""
    matrix = build_feature_matrix(
        with_split(feature_table(spark, source, as_of), train_share)
    )
    return matrix.rows.select(
        "task_id", "split", *get_feature_names(), "label", "row_weight"
    )


def _median_weights(tasks: DataFrame) -> dict[str, float]:
    """Return the exact median task weight per split, or 0 for a split with no weights."""
    weight_stats = describe(tasks, "task_weight", {"median": 0.5}, by=["split"])
    return {TRAIN: 0.0, TEST: 0.0} | dict(
        weight_stats.select("split", "median").collect()
    )
