"""Data quality checks. Each returns one row of ``check_name``, ``violations``, ``allowed`` and ``passed``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import DataCheckError
from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.frames import union_all


def check_violations(
    name: str, df: DataFrame, violations_sql: str, allowed: int = 0
) -> DataFrame:
    """Check that the aggregate expression ``violations_sql`` over ``df`` is at most ``allowed``."""
    counts = df.agg(
        *aliased_exprs(
            violations=f"bigint(coalesce({violations_sql}, 0))", allowed=f"{allowed:d}L"
        )
    )
    return counts.select(
        F.lit(name).alias("check_name"),
        "*",
        *aliased_exprs(passed="violations <= allowed"),
    )


def check_unique(name: str, df: DataFrame, key: str) -> DataFrame:
    """Check that there are as many distinct keys as rows."""
    return check_violations(name, df, f"count(*) - count(DISTINCT {key})")


def check_not_null(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that ``columns`` contain no nulls."""
    return check_violations(
        name, df, " + ".join(f"count_if({column} IS NULL)" for column in columns)
    )


def enforce_checks(*checks: DataFrame) -> None:
    """Run all the checks, and raise :class:`DataCheckError` listing any that fail."""
    failures = [
        f"{result.check_name} has {result.violations} violations ({result.allowed} allowed)"
        for result in union_all(checks).collect()
        if not result.passed
    ]
    if failures:
        raise DataCheckError("; ".join(failures))
