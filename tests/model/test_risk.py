"""Test the risk model on synthetic features with a known signal: tasks with an unknown start are usually overdue."""

from statistics import median
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from slipgauge.errors import DataCheckError, TrainingError
from slipgauge.model.matrix import (
    BASE_FEATURES,
    get_feature_names,
    build_feature_matrix,
)
from slipgauge.model.risk import (
    Boosting,
    RiskModel,
    find_leaking_features,
    aggregate_binned_examples,
)
from slipgauge.model.training import train_risk_model
from slipgauge.plans.features.split import with_split
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.support.frames import get_physical_plan
from tests.support.settings import session_settings

SMALL_BOOSTING_CONFIG = Boosting(trees=5)


@pytest.fixture(scope="module")
def features(spark):
    """Build features where late starts, department ``new`` and weights above 100 occur only in the test period."""
    return spark.range(1000).selectExpr(
        "format_string('task-%04d', id) AS task_id",
        "date_add(DATE '2024-01-01', int(id div 10)) AS planned_start_date",
        "int(8 + pmod(hash(id, 1), 20)) AS planned_duration_days",
        "planned_duration_days - 7 AS days_remaining_at_pred",
        "decimal(if(id % 10 = 0, NULL, id % 4 + if(id < 800, 0, 100))) AS task_weight",
        "if(id % 11 = 0, NULL, id % 2 = 0) AS is_planned",
        "false AS is_cross_department",
        "id % 3 AS num_revisions_before_pred",
        "CASE WHEN id >= 950 THEN 'new' WHEN id % 5 = 0 THEN 'old' END AS department_id",
        "nullif(id % 6, 5) AS employee_active_workload",
        "CASE WHEN pmod(hash(id), 3) = 0 THEN 'unknown' WHEN id >= 900 THEN 'late' ELSE 'on_time' END started_late_cat",
        "if(id % 97 = 0, NULL, (started_late_cat = 'unknown') != (pmod(hash(id, 2), 12) = 0)) AS calculated_overdue",
    )


@pytest.fixture(scope="module")
def training(features):
    return train_risk_model(features, SMALL_BOOSTING_CONFIG)


def test_model_learns_synthetic_signal(spark, training):
    scored_rows = training.scored_test().collect()
    assert all(0 <= row.predicted_proba <= 1 for row in scored_rows)
    # Exclude late starts: the model cannot learn a category that is absent from the training set.
    labels_and_scores = [
        (row.label, row.predicted_proba)
        for row in scored_rows
        if row.started_late_cat != "late"
    ]
    assert brute_force.roc_auc(labels_and_scores) > 0.8
    assert training.model.importances(spark).first().feature.startswith("startcat_")


def test_unseen_start_state_is_one_hot_encoded_as_zeros(training):
    late_df = training.matrix.test.filter("started_late_cat = 'late'")
    assert_rows_equal(
        late_df.select(
            "startcat_late", "startcat_on_time", "startcat_unknown"
        ).distinct(),
        [(0, 0, 0)],
    )


def test_importances_cover_features_seen_in_training(spark, training):
    rows = training.model.importances(spark).collect()
    importances = {row.feature: row.importance for row in rows}
    assert set(importances) == {*BASE_FEATURES, "startcat_on_time", "startcat_unknown"}
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["is_cross_department"] == 0
    assert [
        row.ranking
        for row in sorted(rows, key=lambda row: (-row.importance, row.feature))
    ] == list(range(1, 11))


def test_class_weights_are_balanced(training):
    (_, on_time_weight), (_, overdue_weight) = to_sorted_rows(
        training.matrix.training.groupBy("label").sum("row_weight")
    )
    assert overdue_weight == pytest.approx(on_time_weight)


def test_aggregating_training_rows_preserves_predictions(features):
    low_cardinality_df = features.withColumns(
        dict.fromkeys(["planned_duration_days", "days_remaining_at_pred"], F.lit(9))
    )
    training = train_risk_model(low_cardinality_df, SMALL_BOOSTING_CONFIG)
    train_df = training.matrix.training
    binning = training.model.binning
    assert aggregate_binned_examples(train_df, binning).count() < train_df.count() / 4

    vectors_df = train_df.withColumn("features", array_to_vector(binning.numbers()))
    reference_model = GBTClassifier(
        weightCol="row_weight",
        maxIter=SMALL_BOOSTING_CONFIG.trees,
        maxDepth=3,
        stepSize=0.1,
    ).fit(vectors_df)
    expected_df = reference_model.transform(vectors_df).select(
        "task_id", vector_to_array("probability")[1].alias("predicted_proba")
    )
    assert_tables_equal(
        training.model.predict(train_df).select("task_id", "predicted_proba"),
        expected_df,
    )


def test_scores_are_independent_of_test_labels_and_partitioning(features, training):
    is_test = F.col("planned_start_date") >= training.cutoff
    flipped_df = features.withColumn(
        "calculated_overdue", F.col("calculated_overdue") != is_test
    ).repartition(7)
    retrained = train_risk_model(flipped_df, SMALL_BOOSTING_CONFIG)
    assert to_sorted_rows(retrained.scores().drop("actual_overdue")) == to_sorted_rows(
        training.scores().drop("actual_overdue")
    )


def test_scores_are_independent_of_cluster_size(spark, features):
    high_cardinality_df = features.withColumn(
        "no", F.explode(F.sequence(F.lit(1), F.lit(16)))
    ).withColumns(
        {
            "task_id": F.concat_ws("-", "task_id", "no"),
            "task_weight": F.pmod(F.hash("task_id", "no"), F.lit(500)),
            "employee_active_workload": F.pmod(F.hash("no", "task_id"), F.lit(30)),
        }
    )
    scores = []
    for cores in (1, 16):
        settings = {"spark.sql.shuffle.partitions": str(cores)}
        with patch.object(SparkContext, "defaultParallelism", cores), session_settings(
            spark, settings
        ):
            training = train_risk_model(high_cardinality_df, SMALL_BOOSTING_CONFIG)
            scores.append(to_sorted_rows(training.scores()))
    aggregated_df = aggregate_binned_examples(
        training.matrix.training, training.model.binning
    )
    assert aggregated_df.count() > 10_000
    assert aggregated_df.select(F.spark_partition_id()).distinct().count() > 1
    assert scores[0] == scores[1]


def test_saved_model_reproduces_scores_and_imputes_training_median_weight(
    spark, features, training, tmp_path
):
    training.model.save(spark, tmp_path)
    scored_df = RiskModel.load(spark, tmp_path).score(features)
    assert_tables_equal(scored_df, training.model.score(features))
    rows_with_weight = features.dropna(
        subset=["calculated_overdue", "task_weight"]
    ).collect()
    for df, is_test in ((scored_df, False), (training.matrix.test, True)):
        expected = median(
            row.task_weight
            for row in rows_with_weight
            if (row.planned_start_date >= training.cutoff) == is_test
        )
        assert df.filter("task_id = 'task-0990'").first().task_weight == expected


def test_earliest_errors_of_each_kind_are_flagged_as_samples(training):
    errors = sorted(
        training.errors().collect(),
        key=lambda row: (row.planned_start_date, row.task_id),
    )
    for kind in ("false_positive", "false_negative"):
        sample_flags = [row.is_sample for row in errors if row.error_kind == kind]
        assert len(sample_flags) > 3
        assert sample_flags == [i < 3 for i in range(len(sample_flags))]


def test_error_sampling_uses_partial_window_group_limit(training):
    assert "row_number(), 3, Partial" in get_physical_plan(training.errors())


def test_constant_features_give_half_probability_and_zero_importances(spark, features):
    constants = {
        "department_id": F.lit("old"),
        "started_late_cat": F.lit("late"),
        "is_planned": F.lit(True),
    }
    numeric_cols = [
        name
        for name, dtype in features.dtypes
        if dtype.startswith(("int", "bigint", "decimal"))
    ]
    training = train_risk_model(
        features.withColumns(constants | dict.fromkeys(numeric_cols, F.lit(1))),
        SMALL_BOOSTING_CONFIG,
    )
    assert_rows_equal(training.scores().select("predicted_proba").distinct(), [(0.5,)])
    assert_rows_equal(
        training.model.importances(spark).select("importance").distinct(), [(0,)]
    )


def test_default_features_have_no_target_leakage():
    assert find_leaking_features(get_feature_names()) == []


@pytest.mark.parametrize(
    "name",
    [
        "actual_end_date",
        "is_overdue",
        "stored_overdue",
        "subtask_completion_pct",
        "label",
    ],
)
def test_fit_rejects_leaking_feature(training, name):
    with pytest.raises(TrainingError, match=name):
        RiskModel.fit(training.matrix, inputs=["task_weight", name])


@pytest.mark.parametrize(
    "kept", ["calculated_overdue", "NOT calculated_overdue", "false"]
)
def test_training_requires_both_classes(features, kept):
    with pytest.raises(TrainingError, match="both classes"):
        train_risk_model(features.filter(kept))


def test_null_feature_fails_validation_before_fitting(features):
    with pytest.raises(DataCheckError, match="matrix_complete"):
        build_feature_matrix(
            with_split(
                features.withColumn(
                    "planned_duration_days", F.expr("nullif(planned_duration_days, 9)")
                )
            )
        )


def test_imputes_zero_when_all_weights_in_split_are_null(features):
    matrix = build_feature_matrix(
        with_split(
            features.withColumn(
                "task_weight", F.expr("if(task_weight < 100, task_weight, NULL)")
            )
        )
    )
    assert_rows_equal(matrix.test.select("task_weight").distinct(), [(0,)])
