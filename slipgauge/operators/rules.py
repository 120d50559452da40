"""Row-level validation. A rule is a named SQL condition that is true for invalid rows; null is not a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per rule that it violates, with the rule's name in ``rule``."""
    invalid_df = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return invalid_df.withColumn(
        "rule", F.explode(F.array(*_rule_names_if_violated(rules)))
    ).filter("rule IS NOT NULL")


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule that a row violates, or null if there is none."""
    return F.coalesce(*_rule_names_if_violated(rules))


def rule_count_aggregates(
    rules: Mapping[str, str], weight_col: str | None = None
) -> dict[str, Column]:
    """Return one aggregate per rule that counts the matching rows, weighted by ``weight_col`` if given."""
    if weight_col:
        return {
            name: F.expr(f"coalesce(sum(if({condition}, {weight_col}, 0)), 0)")
            for name, condition in rules.items()
        }
    return {name: F.expr(f"count_if({condition})") for name, condition in rules.items()}


def _rule_names_if_violated(rules: Mapping[str, str]) -> list[Column]:
    return [F.when(F.expr(condition), name) for name, condition in rules.items()]
