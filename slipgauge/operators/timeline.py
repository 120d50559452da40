"""Daily counts and running totals without range joins.

Intervals and events are first aggregated into deltas, one row per key and day. The number of deltas per key is then
bounded by the number of days rather than input rows, and a running sum over them gives the count on any day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.skew import SALT_COLUMN, HotKeys


def compute_interval_deltas(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute the net change in active intervals (``open``) and the number started (``opened``) per key and ``day``.

    Both bounds are inclusive. Intervals that are inverted or have a null bound are ignored.
    """
    boundaries = intervals.filter(f"{start_col} <= {end_col}").selectExpr(
        key, f"stack(2, {start_col}, 1, date_add({end_col}, 1), -1) AS (day, step)"
    )
    return boundaries.groupBy(key, "day").agg(
        *aliased_exprs(open="sum(step)", opened="count_if(step > 0)")
    )


def compute_span_deltas(
    spans: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute the net change in the sums of ``value_cols`` over the active spans, per key and ``day``.

    A span is the half-open interval ``[since, until)``. It is ignored if ``since`` is null, and is open-ended if
    ``until`` is null.
    """
    valid_spans = spans.filter(
        f"{key} IS NOT NULL AND since IS NOT NULL AND (since < until OR until IS NULL)"
    )
    boundaries = valid_spans.selectExpr(
        key, *value_cols, "stack(2, since, 1, until, -1) AS (day, sign)"
    ).filter("day IS NOT NULL")
    return boundaries.groupBy(key, "day").agg(
        *aliased_exprs(**{column: f"sum(sign * {column})" for column in value_cols})
    )


def count_open_per_day(deltas: DataFrame, key: str) -> DataFrame:
    """Expand the output of :func:`compute_interval_deltas` to one row per key and ``day`` with any ``open`` interval."""
    day_window = Window.partitionBy(key).orderBy("day")
    segments = deltas.select(
        key,
        "day",
        "opened",
        F.sum("open").over(day_window).alias("open"),
        F.datediff(F.lead("day").over(day_window), "day").alias("days"),
    )
    exploded = segments.filter("open > 0").withColumn(
        "elapsed", F.expr("explode(sequence(0, days - 1))")
    )
    return exploded.select(
        key,
        *aliased_exprs(
            day="date_add(day, elapsed)",
            open="open",
            opened="if(elapsed = 0, opened, 0)",
        ),
    )


def with_totals_as_of(
    df: DataFrame,
    deltas: DataFrame,
    key: str,
    date_col: str,
    value_cols: Sequence[str],
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the running totals of ``value_cols`` for each row's key, up to and including ``date_col``, defaulting to 0.

    ``deltas`` has one row per ``key`` and ``day``; null keys never match. Rows and deltas are unioned and sorted in
    one window, so the work is linear. Rows with a hot key are salted, and its deltas are replicated to every bucket.
    """
    hot = hot or HotKeys(df, key)
    keyed_deltas = deltas.filter(f"{key} IS NOT NULL").select(
        key, F.col("day").alias("_day"), *value_cols
    )
    probe_rows = df.withColumns({"_day": F.col(date_col), "_is_row": F.lit(True)})
    unioned = hot.split(probe_rows, key, spread_by).unionByName(
        hot.replicate(keyed_deltas, key), allowMissingColumns=True
    )
    deltas_first = F.asc_nulls_first("_is_row")
    running_window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy("_day", deltas_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = unioned.withColumns(
        {
            column: F.coalesce(F.sum(column).over(running_window), F.lit(0))
            for column in value_cols
        }
    )
    return totals.filter("_is_row").select(*df.columns, *value_cols)
