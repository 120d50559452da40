"""Class-weighted gradient-boosted trees that predict a task's risk of becoming overdue."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from slipgauge.errors import TrainingError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.model.matrix import FeatureMatrix, PreprocessingParams, get_feature_names
from slipgauge.operators.binning import Binning
from slipgauge.operators.encoding import TargetEncoding
from slipgauge.operators.frames import create_literal_df
from slipgauge.runtime.workspace import materialize
from slipgauge.sources.published import VersionedOutput

_log = logging.getLogger(__name__)

# Columns that are only available after the outcome is known. Using them as features would leak the target.
OUTCOME_COLUMNS = frozenset(
    {
        "actual_end_date",
        "is_overdue",
        "stored_overdue",
        "subtask_completion_pct",
        "updated_date",
        "delay_days",
        "calculated_overdue",
        "label",
    }
)

# Boosting runs a Spark job per tree level, so tiny partitions only add overhead and huge ones do not stay cached.
# Above this many rows, partition count and partition size both scale with the square root of the row count.
_FIRST_PARTITION_ROWS = 10_000


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. ``bins`` is the maximum number of bins per feature."""

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 32


DEFAULT_BOOSTING_PARAMS = Boosting()


def find_leaking_features(inputs: Iterable[str]) -> list[str]:
    """Return the features in ``inputs`` that would leak the target."""
    return sorted(OUTCOME_COLUMNS.intersection(inputs))


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT model with its feature binning and preprocessing parameters."""

    trees: GBTClassificationModel
    binning: Binning
    values: PreprocessingParams

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(self.binning.edges)

    @classmethod
    def fit(
        cls,
        matrix: FeatureMatrix,
        boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
        inputs: Sequence[str] | None = None,
    ) -> RiskModel:
        """Fit on the full training set. Raises :class:`TrainingError` on target leakage or a missing class."""
        inputs = tuple(inputs or get_feature_names(matrix.values.start_states))
        if leaking_features := find_leaking_features(inputs):
            raise TrainingError(
                f"these inputs are not known at the checkpoint: {', '.join(leaking_features)}"
            )
        if not (matrix.train_overdue and matrix.train_on_time):
            raise TrainingError(
                f"training needs both classes, but has {matrix.train_overdue} overdue "
                f"and {matrix.train_on_time} on-time tasks"
            )
        _log.info(
            "fitting on %d overdue and %d on-time tasks",
            matrix.train_overdue,
            matrix.train_on_time,
        )
        classifier = GBTClassifier(
            weightCol="row_weight",
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.learning_rate,
            maxBins=boosting.bins,
            seed=boosting.seed,
        )
        binning = Binning.learn(matrix.training, inputs, boosting.bins)
        return cls(
            classifier.fit(aggregate_binned_examples(matrix.training, binning)),
            binning,
            matrix.values,
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``predicted_proba``, the probability of becoming overdue, to rows that are already encoded."""
        predictions = self.trees.transform(
            encoded_df.withColumn("features", array_to_vector(self.binning.numbers()))
        )
        return predictions.select(
            *encoded_df.columns,
            vector_to_array("probability")[1].alias("predicted_proba"),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Encode feature-table rows using only the fitted preprocessing parameters, then call :meth:`predict`."""
        return self.predict(self.values.encode(features))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total impurity reduction, ranked in descending order."""
        importances = dict(
            zip(
                self.inputs,
                self.trees.featureImportances.toArray().tolist(),
                strict=True,
            )
        )
        ranked = enumerate(
            sorted(importances, key=lambda name: (-importances[name], name)), start=1
        )
        rows = [
            {"feature": name, "importance": importances[name], "ranking": rank}
            for rank, name in ranked
        ]
        return create_literal_df(spark, rows)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the model as a new version in ``model_dir``."""
        output = VersionedOutput(spark, model_dir)
        department_encoding = self.values.departments
        version = output.draft(
            {
                "bin_edges": list(self.binning.edges.items()),
                "start_states": self.values.start_states,
                "median_weight": self.values.median_weight,
                "cutoff": self.values.cutoff.isoformat(),
                "department_key": department_encoding.key,
                "overall_rate": department_encoding.overall_rate,
            }
        )
        (path,) = output.paths(version)
        self.trees.write().session(spark).save(f"{path}/trees")
        department_encoding.rates.write.parquet(f"{path}/department_rates")
        output.commit(version)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RiskModel:
        """Load the current model version from ``model_dir``."""
        output = VersionedOutput(spark, model_dir)
        version = output.current()
        (path,), metadata = output.paths(version), version.notes
        rates = spark.read.parquet(f"{path}/department_rates")
        department_encoding = TargetEncoding(
            metadata["department_key"], rates, metadata["overall_rate"]
        )
        cutoff = date.fromisoformat(metadata["cutoff"])
        preprocessing = PreprocessingParams(
            department_encoding,
            tuple(metadata["start_states"]),
            metadata["median_weight"],
            cutoff,
        )
        trees = GBTClassificationModel.read().session(spark).load(f"{path}/trees")
        return cls(trees, Binning(dict(metadata["bin_edges"])), preprocessing)


def aggregate_binned_examples(train_df: DataFrame, binning: Binning) -> DataFrame:
    """Aggregate training rows with identical bins and label into one row with their total weight.

    The trees cannot distinguish such rows, so the loss is unchanged. The hundreds of boosting passes then scan a table
    whose size is bounded by the number of bin combinations, regardless of the number of tasks. The result is
    checkpointed to truncate its lineage before those passes.

    Summation order breaks ties between equally good splits. For reproducibility, partitioning and sort order therefore
    depend only on the data, never on the cluster size.
    """
    grouped = train_df.groupBy(binning.numbers().alias("bins"), "label", "row_weight")
    aggregated_df = materialize(
        grouped.agg(*aliased_exprs(weight="row_weight * count(*)"))
    )
    num_partitions = math.ceil(math.sqrt(aggregated_df.count() / _FIRST_PARTITION_ROWS))
    sorted_df = aggregated_df.repartition(num_partitions, "bins").sortWithinPartitions(
        *aggregated_df.columns
    )
    return sorted_df.select(
        array_to_vector("bins").alias("features"),
        "label",
        *aliased_exprs(row_weight="weight"),
    ).checkpoint()
