"""Measure feature drift between the training and test sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipgauge.defaults import AS_OF, TRAIN_FRACTION
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.model.matrix import get_feature_names, build_feature_matrix
from slipgauge.operators.metrics import class_separation
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import IS_TEST, with_split
from slipgauge.sources.published import PublishedTable
from slipgauge.sources.tables import Source


def feature_drift(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    train_share: float = TRAIN_FRACTION,
    features: str | None = None,
) -> DataFrame:
    """Measure each feature's distribution shift between the training and test periods.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 if they do not overlap.
    It is null if either split is empty. ``features`` names a published feature table to read instead of building one.
    """
    features_df = (
        PublishedTable(spark, features).read()
        if features
        else feature_table(spark, source, as_of)
    )
    unpivoted_df = build_feature_matrix(
        with_split(features_df, train_share)
    ).rows.unpivot("split", get_feature_names(), "feature", "value")
    return class_separation(unpivoted_df, IS_TEST, "value", ["feature"]).select(
        "feature",
        *aliased_exprs(
            train_mean="negative_mean",
            test_mean="positive_mean",
            ks_distance="distance",
        )
    )
