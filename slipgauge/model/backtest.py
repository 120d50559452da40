"""Backtest the risk model by refitting it at earlier cutoff dates, to check that its performance is stable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.defaults import ALERT_THRESHOLD, AS_OF
from slipgauge.errors import ParameterError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.model.matrix import build_feature_matrix
from slipgauge.model.risk import DEFAULT_BOOSTING_PARAMS, Boosting, RiskModel
from slipgauge.model.training import TrainingResult
from slipgauge.operators.frames import union_all
from slipgauge.plans.features.checkpoint import feature_table
from slipgauge.plans.features.split import split_at_cutoff
from slipgauge.runtime.session import map_concurrently
from slipgauge.sources.tables import Source

_COUNT_COLUMNS = ("train_rows", "test_rows", "test_overdue")
_METRIC_COLUMNS = ("roc_auc", "precision", "recall")


def risk_model_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    quarters: int = 3,
    threshold: float = ALERT_THRESHOLD,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """For each recent full quarter, train on the tasks planned to start before it and test on those within it.

    Encodings and class weights are refitted per quarter. Metrics are null if a quarter's training set lacks a class.
    """
    if quarters < 1:
        raise ParameterError(f"at least one quarter is needed, not {quarters}")
    features = feature_table(spark, source, as_of)

    def evaluate_quarter(quarters_back: int) -> DataFrame:
        start = _quarter_start(as_of, -quarters_back)
        end = _quarter_start(as_of, 1 - quarters_back)
        matrix = build_feature_matrix(
            split_at_cutoff(features.filter(F.col("planned_start_date") < end), start)
        )
        if matrix.train_overdue and matrix.train_on_time:
            metrics_df = TrainingResult(
                matrix, RiskModel.fit(matrix, boosting), start
            ).metrics((threshold,))
        else:
            count_exprs = aliased_exprs(
                train_rows=f"{matrix.train_rows}L",
                test_rows="count(*)",
                test_overdue="count_if(label = 1)",
            )
            metrics_df = matrix.test.agg(
                *count_exprs,
                *aliased_exprs(**dict.fromkeys(_METRIC_COLUMNS, "double(NULL)")),
            )
        return metrics_df.select(
            F.lit(start).alias("quarter_start"), *_COUNT_COLUMNS, *_METRIC_COLUMNS
        )

    return union_all(map_concurrently(spark, evaluate_quarter, range(quarters, 0, -1)))


def _quarter_start(day: date, quarter_offset: int) -> date:
    year, quarter = divmod(4 * day.year + (day.month - 1) // 3 + quarter_offset, 4)
    return date(year, 3 * quarter + 1, 1)
