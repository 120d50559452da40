"""Helpers for unioning DataFrames and building report rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that expands each input row into ``rows``, whose values are columns or literals.

    Applied to a global aggregate, it produces every report row even if the input was empty.
    """
    first_row, *other_rows = rows
    values = [
        F.lit(row[name]) for row in (first_row, *other_rows) for name in first_row
    ]
    return F.stack(F.lit(1 + len(other_rows)), *values).alias(*first_row)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of precomputed values."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))
