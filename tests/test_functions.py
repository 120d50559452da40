"""Tests for exact rounding and date arithmetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from slipgauge.functions.dates import ceil_to_utc_date, to_utc_date
from slipgauge.functions.ratios import fraction_or_zero, percentage, rounded_ratio
from tests.support.settings import session_settings


def test_rounds_half_up(spark):
    row = (
        spark.range(1)
        .select(percentage("1", "16"), rounded_ratio("1001", "2000", 3))
        .first()
    )
    assert row == (6.3, 0.501)


def test_percentage_matches_decimal_arithmetic(spark):
    pairs_df = spark.range(160 * 160).selectExpr(
        "id div 160 AS part", "id % 160 + 1 AS whole"
    )
    for numerator, denominator, actual in pairs_df.select(
        "*", percentage("part", "whole")
    ).collect():
        assert actual == float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )


def test_percentage_does_not_overflow_on_large_values(spark):
    assert (
        spark.range(1)
        .select(percentage("1000000000000000", "3000000000000000"))
        .first()[0]
        == 33.3
    )


def test_division_by_zero(spark):
    assert spark.range(1).select(
        percentage("id", "id"), fraction_or_zero("id", "id")
    ).first() == (None, 0.0)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    ("moment", "day", "known_on"),
    [
        ("2024-03-10 00:00:00", date(2024, 3, 10), date(2024, 3, 10)),
        ("2024-03-10 00:00:00.000001", date(2024, 3, 10), date(2024, 3, 11)),
        ("1969-12-31 23:59:59.999999", date(1969, 12, 31), date(1970, 1, 1)),
    ],
)
def test_utc_dates_ignore_session_time_zone(spark, zone, moment, day, known_on):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.sql(f"SELECT TIMESTAMP '{moment}Z' AS moment")
        assert df.select(to_utc_date("moment"), ceil_to_utc_date("moment")).first() == (
            day,
            known_on,
        )
