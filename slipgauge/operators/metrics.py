"""Binary classification metrics for any DataFrame with a label and a score.

A label is a boolean or 0/1 column. Rows without a label or a score are excluded. A score at or above the threshold
is a positive prediction, and ratios with a zero denominator are 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.functions.ratios import fraction_or_zero
from slipgauge.operators.frames import explode_rows
from slipgauge.operators.joins import lookup_join
from slipgauge.operators.ordered import with_running_totals
from slipgauge.runtime.workspace import materialize

_CLASS_COUNT_EXPRS = {
    "all_positives": "coalesce(sum(positives), 0)",
    "all_negatives": "coalesce(sum(negatives), 0)",
}
_PAIR_COUNT_EXPR = "double(sum(positives)) * sum(negatives)"

# Aggregates over a score curve. For each negative, ROC-AUC counts the higher-scoring positives plus half of the tied ones.
_RANKING_METRIC_EXPRS = {
    "roc_auc": f"try_divide(sum(negatives * (running_positives - positives / 2)), {_PAIR_COUNT_EXPR})",
    "average_precision": (
        "try_divide(sum(positives * (running_positives / (running_positives + running_negatives))), sum(positives))"
    ),
}


def score_curve(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, with running totals by descending score."""
    counts = (
        _select_valid_cases(scored, label, score, by)
        .groupBy(*by, "score")
        .agg(*_class_counts())
    )
    return with_running_totals(
        counts, ["positives", "negatives"], [F.desc("score")], by
    )


def evaluate_thresholds(
    scored: DataFrame, label: str, score: str, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row per threshold with its confusion matrix metrics, and the exact ROC-AUC and average precision."""
    if not thresholds:
        raise ParameterError("at least one threshold is needed")
    conditions = {
        float(threshold): f"score >= {float(threshold)}D" for threshold in thresholds
    }
    return _compute_confusion_metrics(
        score_curve(scored, label, score),
        "threshold",
        conditions,
        _RANKING_METRIC_EXPRS,
    )


def evaluate_rules(df: DataFrame, label: str, rules: Mapping[str, str]) -> DataFrame:
    """Return one row of confusion matrix metrics per rule, a named SQL condition that predicts the positive class."""
    class_indicators = aliased_exprs(
        positives=f"int(boolean({label}))", negatives=f"int(NOT boolean({label}))"
    )
    return _compute_confusion_metrics(
        df.select("*", *class_indicators), "rule", rules, {}
    )


def threshold_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, using each distinct score as a threshold."""
    return score_curve(scored, label, score).select(
        *aliased_exprs(
            threshold="score",
            true_positives="running_positives",
            false_positives="running_negatives",
            false_negatives="total_positives - running_positives",
        ),
        fraction_or_zero(
            "running_positives", "running_positives + running_negatives"
        ).alias("precision"),
        fraction_or_zero("running_positives", "total_positives").alias("recall"),
        fraction_or_zero("running_negatives", "total_negatives").alias(
            "false_positive_rate"
        ),
    )


def calibration_curve(
    scored: DataFrame, label: str, score: str, bands: int = 10
) -> DataFrame:
    """Compute ``cases``, ``mean_score`` and ``observed_rate`` for each non-empty score band between 0 and 1."""
    band_start = f"least(floor(score * {bands:d}), {bands - 1}) / {bands}"
    banded = _select_valid_cases(scored, label, score, ()).groupBy(
        *aliased_exprs(band_start=band_start)
    )
    return banded.agg(
        *aliased_exprs(
            cases="count(*)", mean_score="avg(score)", observed_rate="avg(int(label))"
        )
    )


def evaluate_groups(
    scored: DataFrame, label: str, score: str, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ``cases``, ``positives``, exact ``roc_auc``, ``recall`` and ``false_positive_rate`` per group."""
    threshold_filter = f"FILTER (WHERE score >= {float(threshold)}D)"
    groups = score_curve(scored, label, score, by).groupBy(*by)
    return groups.agg(
        *aliased_exprs(
            cases="sum(positives + negatives)",
            positives="sum(positives)",
            roc_auc=_RANKING_METRIC_EXPRS["roc_auc"],
        ),
        fraction_or_zero(f"sum(positives) {threshold_filter}", "sum(positives)").alias(
            "recall"
        ),
        fraction_or_zero(f"sum(negatives) {threshold_filter}", "sum(negatives)").alias(
            "false_positive_rate"
        ),
    )


def class_separation(
    scored: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``positive_mean`` and ``negative_mean`` score and exact Kolmogorov-Smirnov ``distance``."""
    cdf_diff = "try_divide(running_positives, total_positives) - try_divide(running_negatives, total_negatives)"
    groups = score_curve(scored, label, score, by).groupBy(*by)
    return groups.agg(
        *aliased_exprs(
            positive_mean="try_divide(sum(score * positives), sum(positives))",
            negative_mean="try_divide(sum(score * negatives), sum(negatives))",
            distance=f"max(abs({cdf_diff}))",
        )
    )


def evaluate_groups_approx(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    bins: int = 2000,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute exact ``cases`` and ``positives`` and approximate ``roc_auc`` and ``median_score`` per group.

    Scores from 0 to 1 are counted into ``bins`` equal-width bins, so only histograms are shuffled. The median is off
    by at most one bin. Pairs that share a bin count as ties, which bounds the error of the ROC-AUC. Groups whose
    scores are so concentrated that the bound exceeds ``tolerance`` fall back to the exact computation.
    """
    bin_index = F.expr(f"floor(least(greatest(score, 0), 1) * {bins:d}) AS bin")
    binned = _select_valid_cases(scored, label, score, by).groupBy(*by, bin_index)
    histogram = binned.agg(
        *_class_counts(), *aliased_exprs(low="min(score)", high="max(score)")
    )
    group_window = Window.partitionBy(*by)
    for count_col in ("positives", "negatives"):
        running = F.sum(count_col).over(group_window.orderBy(F.desc("bin")))
        total = F.sum(count_col).over(group_window)
        histogram = histogram.withColumns(
            {f"running_{count_col}": running, f"total_{count_col}": total}
        )
    estimates = materialize(_summarise_bins(histogram, by))

    exceeds_tolerance = F.zeroifnull("error_bound") > tolerance
    group_key = F.struct(*by).alias("_key")
    fallback_groups = estimates.filter(exceeds_tolerance).select(
        group_key, F.lit(True).alias("_unsure")
    )
    if not fallback_groups.isEmpty():
        fallback_rows = lookup_join(
            scored.select("*", group_key), fallback_groups, "_key", spread_by=score
        ).filter("_unsure")
        curve = score_curve(fallback_rows, label, score, by).select(
            "*", *aliased_exprs(low="score", high="score")
        )
        estimates = estimates.filter(~exceeds_tolerance).unionByName(
            _summarise_bins(curve, by)
        )
    return estimates.drop("error_bound")


def _summarise_bins(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    reaches_median = "2 * (running_positives + running_negatives) >= total_positives + total_negatives"
    return histogram.groupBy(*by).agg(
        *aliased_exprs(
            cases="sum(positives + negatives)",
            positives="sum(positives)",
            roc_auc=_RANKING_METRIC_EXPRS["roc_auc"],
            median_score=f"max((low + high) / 2) FILTER (WHERE {reaches_median})",
            error_bound=f"try_divide(sum(if(low < high, positives / 2 * negatives, 0)), {_PAIR_COUNT_EXPR})",
        )
    )


def _select_valid_cases(
    scored: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    cases = scored.select(
        *by, *aliased_exprs(label=f"boolean({label})", score=f"double({score})")
    )
    return cases.filter("label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)")


def _class_counts() -> list[Column]:
    return aliased_exprs(positives="count_if(label)", negatives="count_if(NOT label)")


def _compute_confusion_metrics(
    counts: DataFrame,
    key_col: str,
    conditions: Mapping[object, str],
    shared_aggs: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``positives`` and ``negatives`` in one pass into one row per condition, each including ``shared_aggs``."""
    predicted_counts = {
        f"{count_col}_{index}": f"coalesce(sum({count_col}) FILTER (WHERE {condition}), 0)"
        for index, condition in enumerate(conditions.values())
        for count_col in ("positives", "negatives")
    }
    condition_rows = explode_rows(
        {
            key_col: key,
            "true_positives": F.col(f"positives_{index}"),
            "false_positives": F.col(f"negatives_{index}"),
        }
        for index, key in enumerate(conditions)
    )
    confusion_counts = counts.agg(
        *aliased_exprs(**_CLASS_COUNT_EXPRS, **predicted_counts, **shared_aggs)
    ).select("*", condition_rows)
    correct_count = "true_positives + all_negatives - false_positives"
    return confusion_counts.select(
        key_col,
        "true_positives",
        "false_positives",
        *aliased_exprs(
            false_negatives="all_positives - true_positives",
            true_negatives="all_negatives - false_positives",
            review_workload="true_positives + false_positives",
        ),
        fraction_or_zero("true_positives", "true_positives + false_positives").alias(
            "precision"
        ),
        fraction_or_zero("true_positives", "all_positives").alias("recall"),
        fraction_or_zero(
            "2 * true_positives", "true_positives + false_positives + all_positives"
        ).alias("f1"),
        fraction_or_zero(correct_count, "all_positives + all_negatives").alias(
            "accuracy"
        ),
        *shared_aggs,
    )
