"""Referential integrity checks across the source tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.frames import union_all
from slipgauge.operators.joins import lookup_join, resolve_foreign_key
from slipgauge.sources.schemas import (
    FOREIGN_KEYS,
    KPIS,
    KSI_GOALS,
    KSIS,
    MILESTONES,
    POSITIONS,
    SOURCE_TABLES,
    USERS,
    Table,
)
from slipgauge.sources.tables import Source, SourceTables, open_source


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records with a null or dangling reference for each foreign key that the jobs use.

    Records are pre-aggregated by key before joining to the parent tables, so a hot or null key cannot skew the join.
    """
    tables = open_source(spark, source)
    tables.open(*SOURCE_TABLES)
    child_tables = dict.fromkeys(fk.child for fk in FOREIGN_KEYS)
    # Add a zero-count row per foreign key so that those of empty tables still appear in the report.
    placeholders = spark.range(len(FOREIGN_KEYS)).selectExpr(
        "int(id) AS link", "string(NULL) AS key", "0 AS records"
    )
    fk_values = union_all(
        [
            placeholders,
            *[
                _get_foreign_key_values(tables, child_table)
                for child_table in child_tables
            ],
        ]
    )
    key_counts = fk_values.groupBy("link", "key").agg(
        *aliased_exprs(records="sum(records)")
    )

    parent_tables = list(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))
    parent_ids = union_all(
        tables.raw(table).selectExpr(f"{index} AS parent", "id AS key")
        for index, table in enumerate(parent_tables)
    )
    keys_with_parent = key_counts.withColumn(
        "parent", _lookup_by_link(parent_tables.index(fk.parent) for fk in FOREIGN_KEYS)
    )
    joined = keys_with_parent.join(
        parent_ids.distinct().withColumn("found", F.lit(True)),
        ["parent", "key"],
        "left",
    )

    is_dangling = "key IS NOT NULL AND found IS NULL"
    report = joined.groupBy("link").agg(
        _lookup_by_link(fk.child.name for fk in FOREIGN_KEYS).alias("child_table"),
        _lookup_by_link(fk.column for fk in FOREIGN_KEYS).alias("child_column"),
        *aliased_exprs(
            records="sum(records)",
            null_keys="sum(if(key IS NULL, records, 0))",
            dangling_records=f"sum(if({is_dangling}, records, 0))",
            dangling_keys=f"count_if({is_dangling})",
        ),
    )
    return report.drop("link")


def position_user_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return position-user pairs where only one side references the other, with the status of the back-reference."""
    tables = open_source(spark, source)
    position_mismatches = _find_unreciprocated_links(
        tables, POSITIONS, "user_id", USERS, "current_position_id"
    )
    user_mismatches = _find_unreciprocated_links(
        tables, USERS, "current_position_id", POSITIONS, "user_id"
    )
    return union_all(
        [
            position_mismatches.selectExpr(
                "id AS position_id",
                "target AS user_id",
                "'position' AS claimed_by",
                "other_side",
            ),
            user_mismatches.selectExpr(
                "target AS position_id",
                "id AS user_id",
                "'user' AS claimed_by",
                "other_side",
            ),
        ]
    )


def kpi_goal_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs whose direct goal is not among the goals linked through their milestone and KSI."""
    tables = open_source(spark, source)
    ksi_goals = tables.records(KSI_GOALS, "ksi_id", "goal_id").dropna()
    ksis = tables.records(KSIS, "id AS ksi_id").join(
        ksi_goals.groupBy("ksi_id").count(), "ksi_id", "left"
    )
    milestones = resolve_foreign_key(
        tables.records(MILESTONES, "id AS milestone_id", "ksi_id"),
        ksis,
        "ksi_id",
        spread_by="milestone_id",
        hot=tables.hot_keys(MILESTONES, "ksi_id"),
    )
    kpis = (
        tables.raw(KPIS)
        .filter("goal_id IS NOT NULL")
        .select("id", "milestone_id", "goal_id")
        .distinct()
    )
    kpis_with_ksi = lookup_join(
        kpis,
        milestones,
        "milestone_id",
        spread_by="id",
        hot=tables.hot_keys(KPIS, "milestone_id"),
    )
    join_key = F.struct("ksi_id", "goal_id").alias("pair")
    joined = lookup_join(
        kpis_with_ksi.select("*", join_key),
        ksi_goals.select(join_key, *aliased_exprs(found="true")),
        "pair",
        spread_by="id",
    )
    return joined.filter("found IS NULL").select(
        *aliased_exprs(
            kpi_id="id",
            direct_goal_id="goal_id",
            ksi_id="ksi_id",
            chain_goals="coalesce(count, 0)",
        )
    )


def _lookup_by_link(values: Iterable[object]) -> Column:
    """Look up the row's entry in ``values``, which holds one constant per foreign key.

    Rows carry only the ``link`` index to reduce shuffle size.
    """
    return F.get(F.lit(list(values)), "link")


def _get_foreign_key_values(tables: SourceTables, child_table: Table) -> DataFrame:
    """Unpivot the foreign key columns of ``child_table`` into one row per distinct record and foreign key."""
    fk_columns = {
        index: fk.column
        for index, fk in enumerate(FOREIGN_KEYS)
        if fk.child == child_table
    }
    records = (
        tables.raw(child_table)
        .select(*dict.fromkeys([*child_table.key, *fk_columns.values()]))
        .distinct()
    )
    keys_by_index = records.select(
        *[F.col(column).alias(str(index)) for index, column in fk_columns.items()]
    )
    return keys_by_index.unpivot([], None, "link", "key").selectExpr(
        "int(link) AS link", "key", "1 AS records"
    )


def _find_unreciprocated_links(
    tables: SourceTables,
    table: Table,
    foreign_key: str,
    target_table: Table,
    reverse_key: str,
) -> DataFrame:
    references = (
        tables.raw(table)
        .selectExpr("id", f"{foreign_key} AS target")
        .filter("target IS NOT NULL")
        .distinct()
    )
    back_references = tables.records(
        target_table, "id AS target", f"{reverse_key} AS answer", "true AS found"
    )
    joined = lookup_join(
        references,
        back_references,
        "target",
        spread_by="id",
        hot=tables.hot_keys(table, foreign_key),
    )
    mismatch_reason = "CASE WHEN found IS NULL THEN 'missing' WHEN answer IS NULL THEN 'unset' ELSE 'elsewhere' END"
    return joined.filter("NOT answer <=> id").select(
        "id", "target", *aliased_exprs(other_side=mismatch_reason)
    )
