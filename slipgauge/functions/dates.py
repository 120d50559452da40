"""Conversions between timestamps and UTC dates. They use epoch microseconds, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return _micros_to_date(f"unix_micros({timestamp_col})")


def ceil_to_utc_date(timestamp_col: str) -> Column:
    """Return the first UTC date that starts at or after ``timestamp_col``."""
    return _micros_to_date(f"(unix_micros({timestamp_col}) + {_MICROS_PER_DAY - 1})")


def utc_start_of_day(date_col: str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``date_col``."""
    return F.expr(f"timestamp_micros(unix_date({date_col}) * {_MICROS_PER_DAY})")


def _micros_to_date(micros: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )
