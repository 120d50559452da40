"""Join fan-out analysis: compute each join's output row count without running the row-level join.

Task rows are aggregated to counts per join key. Each join multiplies the counts by the number of matching parent rows
and stores the result in a new column, so each join chain takes a single pass over progressively smaller tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipgauge.functions.expressions import aliased_exprs
from slipgauge.operators.frames import explode_rows
from slipgauge.operators.joins import lookup_join
from slipgauge.plans.dataset.hierarchy import LEVEL_TABLES, LEVELS
from slipgauge.sources.schemas import (
    DEPARTMENTS,
    GOALS,
    KSI_GOALS,
    POSITIONS,
    TASKS,
    USERS,
    Table,
)
from slipgauge.sources.tables import Source, SourceTables, open_source


def join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the task row count after each hierarchy and organisation left join, with and without deduplication."""
    tables = open_source(spark, source)
    tables.open(TASKS, *LEVEL_TABLES, KSI_GOALS, GOALS, POSITIONS, DEPARTMENTS, USERS)
    return _compute_hierarchy_fanout(tables).unionByName(
        _compute_organisation_fanout(tables)
    )


def compute_position_fanout(tasks: DataFrame, tables: SourceTables) -> DataFrame:
    """Return one row with ``row_count_no_dedup``, the row count of raw tasks left-joined to raw positions.

    ``tasks`` must have a ``count`` column with the number of raw rows that each row represents.
    """
    counts_by_position = tasks.groupBy("position_id").agg(
        *aliased_exprs(count="sum(count)")
    )
    joined = counts_by_position.join(
        _count_rows_per_record(tables, POSITIONS, "position_id"), "position_id", "left"
    )
    return joined.agg(
        *aliased_exprs(
            row_count_no_dedup="coalesce(sum(count * coalesce(copies, 1)), 0)"
        )
    )


def _compute_hierarchy_fanout(tables: SourceTables) -> DataFrame:
    path_counts = _init_task_paths(tables, "major_activity_id")
    for level in LEVELS:
        next_join_key = level.parent_key or "id AS linked_ksi_id"
        path_counts = _join_parent(
            path_counts,
            level.name,
            level.key,
            _count_rows_per_record(tables, level.table, level.key, next_join_key),
        )

    ksi_goal_counts = (
        tables.raw(KSI_GOALS)
        .groupBy("ksi_id", "goal_id")
        .agg(*aliased_exprs(repeats="count(*)"))
    )
    hot_keys = tables.hot_keys(KSI_GOALS, "goal_id")
    with_goals = lookup_join(
        ksi_goal_counts,
        _count_rows_per_record(tables, GOALS, "goal_id"),
        "goal_id",
        spread_by="ksi_id",
        hot=hot_keys,
    )
    counts_by_ksi = with_goals.groupBy(F.col("ksi_id").alias("linked_ksi_id")).agg(
        *aliased_exprs(
            pairs="count(*)",
            links="sum(repeats)",
            goals="sum(repeats * coalesce(copies, 1))",
        )
    )
    joined = _aggregate_paths(path_counts, "linked_ksi_id").join(
        counts_by_ksi, "linked_ksi_id", "left"
    )
    fanout_columns = aliased_exprs(
        rows_ksi_goals="rows_ksi * coalesce(links, 1)",
        rows_goal="rows_ksi * coalesce(goals, 1)",
        rows_per_goal="rows_distinct * coalesce(pairs, 1)",
    )
    return _build_fanout_report(
        joined.select("*", *fanout_columns),
        [level.name for level in LEVELS],
        per_goal=["ksi_goals", "goal"],
    )


def _compute_organisation_fanout(tables: SourceTables) -> DataFrame:
    positions = _count_rows_per_record(
        tables, POSITIONS, "position_id", "department_id", "user_id"
    )
    path_counts = _join_parent(
        _init_task_paths(tables, "position_id"), "position", "position_id", positions
    )
    departments = _count_rows_per_record(tables, DEPARTMENTS, "department_id")
    hot_keys = tables.hot_keys(POSITIONS, "department_id")
    path_counts = _apply_fanout(
        lookup_join(
            path_counts,
            departments,
            "department_id",
            spread_by="position_id",
            hot=hot_keys,
        ),
        "department",
    )
    path_counts = _join_parent(
        path_counts, "user", "user_id", _count_rows_per_record(tables, USERS, "user_id")
    )
    return _build_fanout_report(path_counts, ["position", "department", "user"])


def _count_rows_per_record(
    tables: SourceTables, table: Table, key: str, *foreign_keys: str
) -> DataFrame:
    """Count raw rows as ``copies``, grouped by ``id`` (aliased to ``key``) and ``foreign_keys``."""
    df = tables.raw(table).selectExpr(f"id AS {key}", *foreign_keys)
    return df.groupBy(*df.columns).agg(*aliased_exprs(copies="count(*)"))


def _init_task_paths(tables: SourceTables, key: str) -> DataFrame:
    return _count_rows_per_record(tables, TASKS, "task_id", key).selectExpr(
        key, "1L AS rows_distinct", "copies AS rows_so_far"
    )


def _aggregate_paths(path_counts: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in path_counts.columns
        if name.startswith("rows_")
    }
    return path_counts.groupBy(*keys).agg(*aliased_exprs(**sum_exprs))


def _join_parent(
    path_counts: DataFrame, join_name: str, join_key: str, parent_counts: DataFrame
) -> DataFrame:
    return _apply_fanout(
        _aggregate_paths(path_counts, join_key).join(parent_counts, join_key, "left"),
        join_name,
    )


def _apply_fanout(path_counts: DataFrame, join_name: str) -> DataFrame:
    row_count = F.expr("rows_so_far * coalesce(copies, 1)")
    return path_counts.withColumns(
        {"rows_so_far": row_count, f"rows_{join_name}": row_count}
    ).drop("copies")


def _build_fanout_report(
    path_counts: DataFrame, join_names: Sequence[str], per_goal: Sequence[str] = ()
) -> DataFrame:
    deduped_columns = dict.fromkeys(join_names, "rows_distinct") | dict.fromkeys(
        per_goal, "rows_per_goal"
    )
    return _aggregate_paths(path_counts).select(
        explode_rows(
            {
                "link": join_name,
                "raw_rows": F.col(f"rows_{join_name}"),
                "deduped_rows": F.col(column),
            }
            for join_name, column in deduped_columns.items()
        )
    )
