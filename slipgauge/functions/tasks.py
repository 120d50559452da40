"""Task-level business rules, expressed over the columns of the task dataset.

They follow SQL's three-valued logic: a task with a null status is neither completed nor active, and has a null label.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipgauge.functions.dates import to_utc_date

START_STATES = ("late", "on_time", "unknown")


def is_completed() -> Column:
    """Return whether the status is exactly ``completed``. Any other status, including cancelled, counts as active."""
    return F.expr("status = 'completed'")


def completion_date() -> Column:
    """Return a completed task's actual end date, which is often null, falling back to its last update date."""
    return F.when(
        is_completed(), F.coalesce("actual_end_date", to_utc_date("updated_date"))
    )


def evaluation_date(as_of: date) -> Column:
    """Return the date to compare with the deadline: the completion date, or ``as_of`` for an active task."""
    return F.when(~is_completed(), as_of).otherwise(completion_date())


def is_overdue(as_of: date) -> Column:
    """Return whether the task missed its deadline, derived from its dates rather than the stored flag."""
    return evaluation_date(as_of) > F.col("planned_end_date")


def uses_fallback_date() -> Column:
    """Return whether the label is based on the last update date instead of an actual end date. Never null."""
    return is_completed().eqNullSafe(True) & F.isnull("actual_end_date")


def delay_days() -> Column:
    """Return the signed number of days from planned to actual end date, or null if the task is not completed."""
    return F.when(is_completed(), F.datediff("actual_end_date", "planned_end_date"))


def started_late(start_col: str = "actual_start_date") -> Column:
    """Return whether the task started late, or null if ``start_col`` is null or after the prediction date."""
    return F.expr(
        f"CASE WHEN {start_col} <= prediction_date THEN {start_col} > planned_start_date END"
    )


def start_state(start_col: str = "actual_start_date") -> Column:
    """Map :func:`started_late` to one of :data:`START_STATES`."""
    is_late = started_late(start_col)
    return F.when(is_late, "late").when(~is_late, "on_time").otherwise("unknown")
