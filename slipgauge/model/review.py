"""Evaluation reports for risk scores produced by any model or rule.

Each report expects one row per task, with the label in ``actual_overdue`` and the score in ``predicted_proba``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.defaults import ALERT_THRESHOLD, REVIEW_THRESHOLDS, UNCERTAINTY_BAND
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators import metrics
from slipgauge.operators.distributions import describe
from slipgauge.plans.dataset.organisation import with_department_name
from slipgauge.sources.tables import SourceTables

LABEL_COL = "actual_overdue"
SCORE_COL = "predicted_proba"


def threshold_report(
    scored_df: DataFrame, thresholds: Sequence[float] = REVIEW_THRESHOLDS
) -> DataFrame:
    """Return confusion counts, review workload and metrics per threshold, with exact ROC-AUC and average precision."""
    return metrics.evaluate_thresholds(scored_df, LABEL_COL, SCORE_COL, thresholds)


def workload_trade_off(scored_df: DataFrame) -> DataFrame:
    """Return the review workload and the number of missed overdue tasks at every possible threshold."""
    return metrics.threshold_curve(scored_df, LABEL_COL, SCORE_COL).withColumnRenamed(
        "false_negatives", "missed_overdue"
    )


def score_distribution(
    scored_df: DataFrame, band: tuple[float, float] = UNCERTAINTY_BAND
) -> DataFrame:
    """Summarize the score distribution. If ``in_band`` is small, the choice of threshold has little effect."""
    summary = describe(
        scored_df,
        SCORE_COL,
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        bands={"in_band": band},
    )
    return summary.select(
        *aliased_exprs(
            cases="count",
            in_band="in_band",
            mean_score="mean",
            stddev_score="stddev",
            min_score="min",
        ),
        *aliased_exprs(p25="p25", p50="p50", p75="p75", max_score="max"),
    )


def calibration_report(scored_df: DataFrame) -> DataFrame:
    """Return the calibration curve: the observed overdue rate in each of ten equal-width score bins."""
    return metrics.calibration_curve(scored_df, LABEL_COL, SCORE_COL)


def evaluate_by_department(
    scored_df: DataFrame, tables: SourceTables, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute evaluation metrics per department. ``scored_df`` must also contain the task's ``position_id``."""
    enriched_df = with_department_name(scored_df, tables)
    metrics_df = metrics.evaluate_groups(
        enriched_df, LABEL_COL, SCORE_COL, ["department_name"], threshold
    )
    return metrics_df.withColumnRenamed("positives", "overdue_cases")


def evaluate_by_month(scored_df: DataFrame) -> DataFrame:
    """Cheap monthly estimates for noticing drift. ``scored`` also needs the task's ``planned_start_date``."""
    dated_df = scored_df.filter("planned_start_date IS NOT NULL")
    monthly_df = dated_df.withColumn(
        "start_month", F.trunc("planned_start_date", "month")
    )
    metrics_df = metrics.evaluate_groups_approx(
        monthly_df, LABEL_COL, SCORE_COL, ["start_month"]
    )
    return metrics_df.withColumnRenamed("positives", "overdue_cases")
