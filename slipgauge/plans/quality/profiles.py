"""Duplication and completeness profiles of the source tables.

Profiles use each table's actual columns instead of its declared schema, so they tolerate schema drift.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.operators.frames import union_all
from slipgauge.operators.profiling import (
    profile_columns,
    duplication,
    estimated_duplication,
)
from slipgauge.sources.schemas import CURRENT_STATE_TABLES, HISTORY, Table
from slipgauge.sources.tables import Source, SourceTables, open_source


def key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact row, id and version counts per table, to distinguish exact duplicates from conflicting versions."""
    return _profile_tables(
        open_source(spark, source), CURRENT_STATE_TABLES, duplication
    )


def approx_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate rows per id in each table, as a cheap check for duplicate loads before running the exact audit."""
    return _profile_tables(
        open_source(spark, source),
        (*CURRENT_STATE_TABLES, HISTORY),
        estimated_duplication,
    )


def column_profiles(tables: SourceTables) -> DataFrame:
    """Profile the current-state tables: each column's type and missing rate, and each table's creation date range."""
    return _profile_tables(
        tables,
        CURRENT_STATE_TABLES,
        lambda df, key: profile_columns(df, key, "created_date"),
    )


def _profile_tables(
    tables: SourceTables,
    schemas: Sequence[Table],
    profile_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    tables.open(*schemas)
    return union_all(
        profile_fn(tables.as_stored(table), *table.key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in schemas
    )
