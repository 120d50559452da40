"""Time-based train/test splitting."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError

TRAIN = "train"
TEST = "test"


def compute_cutoff_date(
    df: DataFrame, date_col: str, train_share: float
) -> date | None:
    """Return the exact date at zero-based rank ``floor(train_share * n)`` of the ``n`` dated rows, or None if ``n`` is 0.

    Rows are counted per day rather than sorted, so the window size is bounded by the number of distinct dates.
    """
    if not 0 < train_share < 1:
        raise ParameterError(
            f"the training share must be strictly between 0 and 1, not {train_share}"
        )
    fraction = Fraction(str(train_share))
    daily_counts = df.filter(f"{date_col} IS NOT NULL").groupBy(date_col).count()
    date_window = Window.orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = daily_counts.withColumns(
        {
            "so_far": F.sum("count").over(date_window),
            "total": F.sum("count").over(full_window),
        }
    )
    test_dates = cumulative.filter(
        f"so_far * {fraction.denominator}BD > total * {fraction.numerator}BD"
    )
    return test_dates.agg(F.min(date_col)).first()[0]


def assign_split(date_col: str, cutoff: date | None) -> Column:
    """Return :data:`TRAIN` for dates before the cutoff and :data:`TEST` otherwise, so no date is in both sets."""
    return F.when(F.col(date_col) < F.lit(cutoff).cast("date"), TRAIN).otherwise(TEST)
