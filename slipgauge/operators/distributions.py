"""Exact descriptive statistics. Spark's built-in ``percentile`` would buffer all the values of a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.ordered import with_running_totals


def describe(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    bands: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``stddev``, ``min`` and ``max`` of the non-null values in each group.

    Each entry of ``quantiles`` adds that exact quantile, interpolated linearly between neighbouring values. Each
    entry of ``bands`` adds the number of values in that closed range. Without ``by`` there is always one row.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    histogram = non_null.groupBy(*by, F.col(value_col).cast("double").alias("x")).agg(
        F.count("*").alias("n")
    )
    cumulative = with_running_totals(
        histogram.withColumn("mass", F.expr("n * x")), ["n", "mass"], ["x"], by
    )
    band_counts = {
        name: f"coalesce(sum(n) FILTER (WHERE x BETWEEN {low}D AND {high}D), 0)"
        for name, (low, high) in (bands or {}).items()
    }
    return cumulative.groupBy(*by).agg(
        *aliased_exprs(
            count="coalesce(sum(n), 0)",
            mean="sum(mass) / sum(n)",
            stddev="sqrt(try_divide(sum(n * pow(x - total_mass / total_n, 2)), sum(n) - 1))",
            min="min(x)",
            max="max(x)",
            **{name: _quantile_sql(quantile) for name, quantile in quantiles.items()},
            **band_counts,
        )
    )


def _quantile_sql(quantile: float) -> str:
    if not 0 <= quantile <= 1:
        raise ParameterError(f"a quantile must be from 0 to 1, not {quantile}")
    position = f"{quantile}D * (total_n - 1)"
    lower = f"min(x) FILTER (WHERE running_n > floor({position}))"
    upper = f"min(x) FILTER (WHERE running_n > ceil({position}))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the number of non-null ``pairs`` and their Pearson ``correlation``.

    The coefficient is null for fewer than two pairs or a constant column, where the built-in ``corr`` would fail.
    """
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    pairs = df.filter(f"{x} IS NOT NULL AND {y} IS NOT NULL")
    return pairs.agg(
        *aliased_exprs(
            pairs="count(*)",
            correlation=f"CASE WHEN {has_variance} THEN {coefficient} END",
        )
    )
