"""Categorical feature encodings fitted on training data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.joins import lookup_join
from slipgauge.operators.skew import HotKeys
from slipgauge.operators.timeline import with_totals_as_of
from slipgauge.runtime.workspace import materialize


@dataclass(frozen=True)
class TargetEncoding:
    """Unsmoothed positive label rates, per category and overall.

    ``rates`` has the columns ``key`` and ``rate``. It is kept as a DataFrame because its cardinality is unbounded.
    """

    key: str
    rates: DataFrame
    overall_rate: float | None

    @classmethod
    def learn(cls, train_df: DataFrame, key: str, label: str) -> TargetEncoding:
        """Fit the encoding on the training rows whose boolean ``label`` is not null."""
        labelled = train_df.filter(f"{label} IS NOT NULL")
        counts = materialize(
            labelled.groupBy(key).agg(
                *aliased_exprs(positives=f"count_if({label})", cases="count(*)")
            )
        )
        overall_rate = counts.agg(F.expr("sum(positives) / sum(cases)")).first()[0]
        return cls(
            key,
            counts.filter(f"{key} IS NOT NULL").selectExpr(
                key, "positives / cases AS rate"
            ),
            overall_rate,
        )

    def apply(self, df: DataFrame, output_col: str, *, spread_by: str) -> DataFrame:
        """Add the rate as ``output_col``. Null and unseen categories get the overall rate and set ``used_global_rate``."""
        encoded = lookup_join(
            df,
            self.rates.withColumnRenamed("rate", output_col),
            self.key,
            spread_by=spread_by,
        )
        fallback = F.lit(self.overall_rate).cast("double")
        return encoded.withColumn("used_global_rate", F.isnull(output_col)).withColumn(
            output_col, F.coalesce(output_col, fallback)
        )


def with_prior_outcomes(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    date_col: str,
    label: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``prior_cases`` and ``prior_positives``, counting labelled training rows with the same key on earlier days.

    Unlike a :class:`TargetEncoding`, these never leak a row's own label.
    """
    labelled = train_df.filter(f"{label} IS NOT NULL")
    daily_counts = labelled.groupBy(key, F.date_add(date_col, 1).alias("day")).agg(
        *aliased_exprs(prior_cases="count(*)", prior_positives=f"count_if({label})")
    )
    return with_totals_as_of(
        df,
        daily_counts,
        key,
        date_col,
        ["prior_cases", "prior_positives"],
        spread_by=spread_by,
        hot=hot,
    )


def one_hot_encode(
    column: str, categories: Sequence[str], seen: Collection[str], prefix: str
) -> dict[str, Column]:
    """Return one 0/1 indicator column per category. Categories not ``seen`` in training are always 0."""
    return {
        prefix
        + category: (
            F.col(column).eqNullSafe(category).cast("int")
            if category in seen
            else F.lit(0)
        )
        for category in categories
    }
